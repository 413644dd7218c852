"""How likely each shared domain spreads misinformation, learned from hand labels.

A domain is judged by the company it keeps: the communities that share it and the
accounts that post it.  Each of them (a *trait*) has a rate, the share of labelled
domains it posts that are labelled ``true``.  A domain's score is a weighted mean of
the rates of its traits.

Labelled domains are dealt to ``FOLDS`` folds, and the rates that judge a domain
leave out the labels of its fold.  Rates are sums, so leaving a fold out is a
subtraction and all folds are learned in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.functions import urls
from spreadlab.operators.joins import bounded_broadcast
from spreadlab.session import work_dir
from spreadlab.sinks.files import materialise, read_csv, write_lines
from spreadlab.tables import Archive

FOLDS = 10
# Labelled domains that the overall rate stands for in the rate of a trait.
PRIOR_DOMAINS = 1.0


def domain_classes(labels: DataFrame) -> DataFrame:
    """``(domain, label)`` for domains labelled ``true`` or ``false`` and never both."""
    sides = labels.where(F.col("misinfo").isin("true", "false")).groupBy("domain").agg(
        F.min("misinfo").alias("label"), F.max("misinfo").alias("other"))
    return sides.where("label = other").select("domain", "label")


def predict_domain_labels(submissions: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """``(domain, label, score)`` for every domain of the link posts; the score is
    between 0 and 1 and higher for domains more likely to be labelled ``true``.

    Domains without a label are written to ``folder``, highest score first."""
    posts = submissions.where(~F.col("is_self")).select(urls.domain("url").alias("domain"), "subreddit", "author")
    posts = posts.where("domain is not null")
    traits = F.explode(F.array(F.struct(F.lit("subreddit").alias("kind"), F.col("subreddit").alias("name")),
                               F.struct(F.lit("author").alias("kind"), F.col("author").alias("name"))))
    uses = posts.groupBy("domain", "subreddit", "author").agg(F.count("*").alias("n")).select("domain", "n", traits.alias("t"))
    uses = uses.groupBy("domain", "t.kind", "t.name").agg(F.log1p(F.sum("n")).alias("weight"))
    uses = uses.where("name is not null and name != '[deleted]'")

    classes = domain_classes(labels).withColumns({
        "fold": F.pmod(F.xxhash64("domain"), F.lit(FOLDS)), "is_true": (F.col("label") == "true").cast("double")})
    domains = posts.select("domain").distinct().join(bounded_broadcast(classes), "domain", "left")
    domains = materialise(domains, f"{folder}/domains")
    known = uses.join(bounded_broadcast(domains.where("fold is not null")), "domain")
    sums = [F.sum(F.col("weight") * F.col("is_true")).alias("hits"), F.sum("weight").alias("total")]
    by_fold = materialise(known.groupBy("kind", "name", "fold").agg(*sums), f"{folder}/rates")
    # Per trait: sums over all folds, and those of each fold to be taken off again.
    rates = by_fold.groupBy("kind", "name").agg(
        F.sum("hits").alias("hits"), F.sum("total").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("fold", F.struct("hits", "total")))).alias("folds"))
    overall = domains.where("fold is not null").groupBy("fold").agg(F.sum("is_true").alias("hits"), F.count("*").alias("total"))
    folds = {r["fold"]: (r["hits"], r["total"]) for r in overall.collect()}  # one row per fold
    prior = {f: (sum(h for k, (h, _) in folds.items() if k != f) + 1) / (sum(n for k, (_, n) in folds.items() if k != f) + 2)
             for f in [None, *range(FOLDS)]}
    own_prior = F.lit(prior[None])
    for fold in range(FOLDS):
        own_prior = F.when(F.col("fold") == fold, prior[fold]).otherwise(own_prior)

    judged = uses.join(rates, ["kind", "name"]).join(domains.select("domain", "fold"), "domain")
    own = F.col("folds")[F.col("fold")]
    total = F.greatest(F.col("total") - F.coalesce(own["total"], F.lit(0.0)), F.lit(0.0))
    hits = F.least(F.greatest(F.col("hits") - F.coalesce(own["hits"], F.lit(0.0)), F.lit(0.0)), total)
    rate = (hits + PRIOR_DOMAINS * own_prior) / (total + PRIOR_DOMAINS)
    # A trait counts by how much it is used for the domain and by how much is known of it.
    weight = F.col("weight") * total / (total + PRIOR_DOMAINS)
    scores = judged.groupBy("domain").agg(F.sum(weight * rate).alias("sum"), F.sum(weight).alias("weight"))
    scored = domains.join(scores, "domain", "left").select(
        "domain", "label", ((F.coalesce("sum", F.lit(0.0)) + PRIOR_DOMAINS * own_prior)
                            / (F.coalesce("weight", F.lit(0.0)) + PRIOR_DOMAINS)).alias("score"))
    scored = materialise(scored, f"{folder}/scores")
    write_lines(scored.where("label is null"), "domain", f"{folder}/to_label.txt", order=[F.desc("score"), "domain"])
    return scored


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """``(domain, misinfo)`` from a hand-label file: CSV without a header line."""
    return read_csv(spark, path, "domain string, misinfo string", header=False)


def audit_labels(labels: DataFrame) -> DataFrame:
    """One row per domain in lower case: how many labels of each kind it has, in how
    many spellings, and whether it is labelled both ``true`` and ``false``.

    The misinformation jobs match the exact spelling, so another spelling is a label
    that they don't see."""
    kinds = {k: F.count_if(F.col("misinfo") == k) for k in ("true", "false", "unknown")}
    counts = labels.groupBy(F.lower("domain").alias("key")).agg(
        *[n.alias(f"{k}_rows") for k, n in kinds.items()],
        F.count_if(~F.coalesce(F.col("misinfo").isin(*kinds), F.lit(False))).alias("other_rows"),
        F.countDistinct("domain").alias("spellings"))
    return counts.select(F.col("key").alias("domain"), "true_rows", "false_rows", "unknown_rows", "other_rows", "spellings",
                         ((F.col("true_rows") > 0) & (F.col("false_rows") > 0)).alias("conflict"))


# --- jobs over an archive folder -------------------------------------------------

def predict_domain_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return predict_domain_labels(a.submissions, a.domain_labels, work_dir(spark, "predict_domain_labels"))
