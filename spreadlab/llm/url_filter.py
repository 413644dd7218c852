"""Which crawled URLs to keep: rules on hosts and paths, else a learned verdict.

A rule such as ``example.org/es/`` fits its host, every subdomain of it, and
paths that start with its path; the longest fitting rule decides.  URLs without
a rule are judged by logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.  Everything runs as column
expressions and Spark ML stages.
"""

from __future__ import annotations

import string

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.tables import read_table

GRAMS = (3, 4, 5)
HASHED_GRAMS = 1 << 15

RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

# Invented URLs that show what to block and what to allow.
BLOCKED_URLS = """
casino-royal.test/en/12 www.online-casino.test/slots poker-win.test/fr/88 m.lucky-win.test/jackpot
casino-win-big.test/en/310 sports-bets.test/de/64 www.free-bets-now.test/bonus best-bets.test/en/7 m.betting.test/app
free-spins.test/es/205 cheap-meds.test/en/51 www.pills-store.test/buy diet-pills.test/de/9 cheap-viagra.test/shop
m.online-pharmacy.test/fr/33 adult-video.test/en/77 www.adult-chat.test/live xxx-tube.test/es/18 sexcams.test/adult
m.adult-x-pics.test/en/140 ads-server.test/en/3 www.adtrack.test/pixel track-click.test/fr/61
blog.ads-network.test/banner ads-click.test/de/27 spam-links.test/es/45 www.link-farm.test/page
content-farm.test/en/92 m.spam-mail.test/list seo-farm.test/fr/150 payday-loans.test/en/8 www.quick-cash.test/loan
free-money.test/de/73 m.cheap-watches.test/replica free-prize.test/en/29
""".split()
ALLOWED_URLS = """
daily-news.test/en/article city-library.test/books museum.test/de/14 weather.test/fr/35 university.test/research
en.wiki-notes.test/history blog.gardening.test/es/90 www.townhall.test/minutes school.test/en/6 theatre.test/programme
www.cooking.test/fr/71 m.travel-notes.test/fr/paris science-journal.test/volume/12 hospital.test/de/52
open-data.test/census blog.physics.test/de/28 www.hiking.test/es/19 public-radio.test/listen sports-club.test/en/301
www.bookshop.test/catalogue harbour.test/en/44 the-observer.test/opinion north-star.test/fr/10 m.railway.test/stations
blog.thinking.test/en/55 www.theory.test/fr/140 m.other-things.test/en/9 the-letters.test/de/31 nation.test/es/77
www.threads.test/en/18 mountain.test/en/203 blog.stone-bridge.test/en/64 www.winter.test/de/12 m.earth.test/fr/8
free-software.test/docs trackandfield.test/club www.adulteducation.test/courses farmers-market.test/es/24
addresses.test/maps stations.test/en/130
""".split()


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column | str) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty for null or without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """From after the host up to ``?``, ``#`` or the end."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``, else null.  Of rules of
    one length the first listed wins.  The list is part of the query plan, so it
    should stay in the hundreds."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(reversed(rules), key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked by where it is from."""
    def cut(text: Column, mark: str, n: int) -> Column:
        text = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, n)))
    return F.concat(*[cut(text, mark, n) for text, mark in ((host, "h"), (path, "p")) for n in GRAMS])


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit on a small table ``(url, blocked)``; ``blocked`` is 1.0 or 0.0.

    The last name of a host, such as ``com``, is left out of training and
    scoring: it says little about one site.
    """
    rows = labelled.where("url is not null and blocked is not null")
    rows = rows.select(_site_grams("url").alias("grams"), "blocked")
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=HASHED_GRAMS, binary=True)
    regression = LogisticRegression(labelCol="blocked", regParam=0.02, probabilityCol="chance", maxIter=50)
    return PipelineModel([hashing, regression.fit(hashing.transform(rows))])


def _site_grams(url: Column | str) -> Column:
    """N-grams without the last name of the host; all numbers read alike."""
    plain = lambda text: F.regexp_replace(text, "[0-9]+", "0")
    return _grams(plain(F.regexp_replace(url_host(url), r"\.[^.]*$", "")), plain(url_path(url)))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The table of labelled URLs that comes with the library."""
    rows = [(f"https://{u}", 1.0) for u in BLOCKED_URLS] + [(f"https://{u}", 0.0) for u in ALLOWED_URLS]
    values = ", ".join(f"('{url}', {blocked}D)" for url, blocked in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(url, blocked)")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, chance)``, one row per row of ``pages``.

    ``verdict`` is that of the rule, else ``block`` where the model's ``chance`` of
    a bad URL is above one half.  A null URL or one without ``://`` has an empty
    host and path and is allowed.  Other columns of ``pages`` are not looked at.
    """
    rows = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"),
                        _site_grams("url").alias("grams"))
    scored = train_url_model(labelled).transform(rows)
    chance = vector_to_array("chance")[1]
    rule = rule_for(F.col("host"), F.col("path"), rules)
    learned = F.when((F.col("host") != "") & (chance > 0.5), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule["rule"].alias("rule"),
                         F.coalesce(rule["verdict"], learned).alias("verdict"), chance.alias("chance"))


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the whole pages table."""
    return judge_urls(read_table(spark, folder, "pages"), labelled_urls(spark))
