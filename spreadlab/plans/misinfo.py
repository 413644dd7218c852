"""Misinformation chain: which communities give the most score to links on
flagged domains, how large that share is, and which other domains they promote
(candidates for hand labelling).

The flagged list, the top-n subreddit set and the label table are side inputs
whose size is checked (or bounded by n) before they are broadcast; the link
posts are never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadlab.operators.joins import bounded_broadcast
from spreadlab.operators.ranking import global_rank
from spreadlab.session import work_dir
from spreadlab.sinks.files import materialise, write_csv, write_lines
from spreadlab.functions import urls
from spreadlab.tables import Archive

RATIO_THRESHOLD = 0.3
LINK_COLUMNS = ["id", "url", "subreddit", "score", "domain", "flagged"]


def flag_listed_domains(submissions: DataFrame, flagged_domains: DataFrame) -> DataFrame:
    """Every link post with the domain of its url and whether it is flagged
    (exact match against the distinct list)."""
    links = submissions.where(~F.col("is_self")).select("id", "url", "subreddit", "score",
                                                         urls.domain("url").alias("domain"))
    flagged = bounded_broadcast(flagged_domains.select("domain").distinct().withColumn("_f", F.lit(True)))
    return (links.join(flagged, "domain", "left")
            .select("id", "url", "subreddit", "score", "domain",
                    F.coalesce(F.col("_f"), F.lit(False)).alias("flagged")))


def top_subreddits(links: DataFrame, n: int = 100) -> DataFrame:
    """Subreddits with flagged links, ranked by their summed score (ties by name)."""
    per = (links.where(F.col("flagged")).groupBy("subreddit")
           .agg(F.sum(F.col("score").cast("long")).alias("misinfo_score")))
    order = [F.desc("misinfo_score"), F.asc("subreddit")]
    top = per.orderBy(*order).limit(n)
    # at most n rows reach this window
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "subreddit", "misinfo_score")


def links_in_subreddits(links: DataFrame, subreddits: DataFrame) -> DataFrame:
    chosen = bounded_broadcast(subreddits.select("subreddit").distinct())
    return links.join(chosen, "subreddit", "left_semi").select(*LINK_COLUMNS)


def misinfo_ratio(links: DataFrame) -> DataFrame:
    """Per subreddit: score of flagged links, score of all links and their
    ratio (NULL when the total is 0).  Weighted by score, not by link count."""
    agg = links.groupBy("subreddit").agg(
        F.coalesce(F.sum(F.when(F.col("flagged"), F.col("score").cast("long"))), F.lit(0)).cast("long")
        .alias("misinfo_score"),
        F.sum(F.col("score").cast("long")).alias("total_score"))
    return agg.withColumn("misinfo_ratio", F.when(F.col("total_score") != 0,
                                                  F.col("misinfo_score").cast("double") / F.col("total_score")))


def candidate_domains(links: DataFrame, ratios: DataFrame, threshold: float = RATIO_THRESHOLD) -> DataFrame:
    """Domains of links in subreddits whose ratio is above ``threshold``, by
    summed score (NULL domain counts as ''), ranked."""
    high = ratios.where(F.col("misinfo_ratio") > F.lit(threshold)).select("subreddit")
    chosen = links.join(bounded_broadcast(high), "subreddit", "left_semi")
    per = chosen.groupBy(F.coalesce(F.col("domain"), F.lit("")).alias("domain")).agg(
        F.sum(F.col("score").cast("long")).alias("score"))
    ranked = global_rank(per, [F.desc("score"), F.asc("domain")], "rank")
    return ranked.select("domain", "score", F.col("rank").cast("int").alias("rank"))


def extend_labels(labels: DataFrame, candidates: DataFrame) -> DataFrame:
    """The label table plus every candidate domain it lacks, labelled unknown."""
    old = labels.select("domain", "misinfo", F.lit(False).alias("is_new"))
    new = (candidates.select("domain").join(labels.select("domain").distinct(), "domain", "left_anti")
           .select("domain", F.lit("unknown").alias("misinfo"), F.lit(True).alias("is_new")))
    return old.unionByName(new)


def misinfo_discovery(submissions: DataFrame, flagged_domains: DataFrame, labels: DataFrame,
                      folder: str, n: int = 100, threshold: float = RATIO_THRESHOLD) -> DataFrame:
    """The whole chain.  Each step is written to ``folder`` and the next step
    reads what was written: the link extract (CSV and Parquet), the ratio table,
    the candidate list and the extended label table.  Returns the new domains
    with their score and rank."""
    links = flag_listed_domains(submissions, flagged_domains)
    top = materialise(top_subreddits(links, n), f"{folder}/parquet/top_subreddits")
    extract = materialise(links_in_subreddits(links, top), f"{folder}/parquet/links")
    write_csv(extract, f"{folder}/links.csv")
    ratios = materialise(misinfo_ratio(extract), f"{folder}/parquet/ratios")
    write_csv(ratios.orderBy(F.desc_nulls_last("misinfo_ratio"), "subreddit"), f"{folder}/ratios.csv")
    cands = materialise(candidate_domains(extract, ratios, threshold), f"{folder}/parquet/candidates")
    write_lines(cands, "domain", f"{folder}/candidate_domains.txt", order=["rank"])
    extended = materialise(extend_labels(labels, cands), f"{folder}/parquet/labels")
    write_csv(extended, f"{folder}/labels.csv")
    return (extended.where(F.col("is_new")).select("domain")
            .join(cands, "domain").select("domain", "score", "rank"))


def domain_label_coverage(submissions: DataFrame, labels: DataFrame) -> DataFrame:
    """Per subreddit, link score by the hand label of the link's domain
    (exact match; a domain labelled ``true`` anywhere counts as true, else
    ``false``, else ``unknown``) and the share of score on labelled domains."""
    rank = F.when(F.col("misinfo") == "true", 3).when(F.col("misinfo") == "false", 2) \
        .when(F.col("misinfo") == "unknown", 1).otherwise(0)
    per_domain = labels.groupBy("domain").agg(F.max(rank).alias("_r"))
    links = submissions.where(~F.col("is_self")).select("subreddit", F.col("score").cast("long").alias("score"),
                                                         urls.domain("url").alias("domain"))
    j = links.join(bounded_broadcast(per_domain), "domain", "left")
    z = F.lit(0).cast("long")

    def part(r: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("_r") == r, F.col("score"))), z)

    agg = j.groupBy("subreddit").agg(
        F.sum("score").alias("total_score"), part(3).alias("true_score"), part(2).alias("false_score"),
        part(1).alias("unknown_score"),
        F.coalesce(F.sum(F.when(F.col("_r").isNull() | (F.col("_r") == 0), F.col("score"))), z).alias("unlabelled_score"))
    return agg.withColumn("labelled_share", F.when(
        F.col("total_score") != 0, (F.col("true_score") + F.col("false_score")).cast("double") / F.col("total_score")))


# --- jobs over an archive folder -------------------------------------------------

def _links(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return flag_listed_domains(a.submissions, a.flagged_domains)


def _chain(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame]:
    """The link extract and its ratios, each written once under ``out``."""
    links = _links(spark, folder)
    top = materialise(top_subreddits(links), f"{out}/parquet/top_subreddits")
    extract = materialise(links_in_subreddits(links, top), f"{out}/parquet/links")
    return extract, materialise(misinfo_ratio(extract), f"{out}/parquet/ratios")


def flag_listed_domains_job(spark: SparkSession, folder: str) -> DataFrame:
    return _links(spark, folder)


def top_subreddits_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_subreddits(_links(spark, folder))


def links_in_subreddits_job(spark: SparkSession, folder: str) -> DataFrame:
    links = _links(spark, folder)
    extract = links_in_subreddits(links, top_subreddits(links))
    out = work_dir(spark, "links_in_subreddits")
    extract = materialise(extract, f"{out}/parquet/links")
    write_csv(extract, f"{out}/links.csv")
    return extract


def misinfo_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "misinfo_ratio")
    _extract, ratios = _chain(spark, folder, out)
    write_csv(ratios.orderBy(F.desc_nulls_last("misinfo_ratio"), "subreddit"), f"{out}/ratios.csv")
    return ratios


def candidate_domains_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "candidate_domains")
    extract, ratios = _chain(spark, folder, out)
    cands = candidate_domains(extract, ratios)
    cands = materialise(cands, f"{out}/parquet/candidates")
    write_lines(cands, "domain", f"{out}/candidate_domains.txt", order=["rank"])
    return cands


def extend_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "extend_labels")
    extract, ratios = _chain(spark, folder, out)
    ext = extend_labels(Archive(spark, folder).domain_labels, candidate_domains(extract, ratios))
    ext = materialise(ext, f"{out}/parquet/labels")
    write_csv(ext, f"{out}/labels.csv")
    return ext


def domain_label_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return domain_label_coverage(a.submissions, a.domain_labels)


def misinfo_discovery_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return misinfo_discovery(a.submissions, a.flagged_domains, a.domain_labels, work_dir(spark, "misinfo_discovery"))


# --- reference SQL (DuckDB) over the stored tables, used to test the jobs ---------

_HOST = r"'^(?:https?://)?(?:www\.)?((?:[\p{L}\p{N}_-]+\.)+[\p{L}\p{N}_]+)'"

_LINKS = f"""
links AS (SELECT s.id, s.url, s.subreddit, s.score, d.domain,
                 d.domain IS NOT NULL AND d.domain IN (SELECT domain FROM flagged_domains) AS flagged
          FROM submissions s, LATERAL (SELECT nullif(regexp_extract(s.url, {_HOST}, 1), '') AS domain) d
          WHERE NOT s.is_self)"""
_TOP = """
top AS (SELECT CAST(row_number() OVER (ORDER BY misinfo_score DESC, subreddit) AS INTEGER) AS rank,
               subreddit, misinfo_score
        FROM (SELECT subreddit, CAST(sum(score) AS BIGINT) AS misinfo_score FROM links WHERE flagged
              GROUP BY subreddit) x
        ORDER BY misinfo_score DESC, subreddit LIMIT 100)"""
_EXTRACT = """
extract AS (SELECT * FROM links WHERE subreddit IN (SELECT subreddit FROM top))"""
_RATIO = """
ratio AS (SELECT subreddit, CAST(coalesce(sum(score) FILTER (WHERE flagged), 0) AS BIGINT) AS misinfo_score,
                 CAST(sum(score) AS BIGINT) AS total_score,
                 CASE WHEN sum(score) <> 0 THEN coalesce(sum(score) FILTER (WHERE flagged), 0)::DOUBLE / sum(score)
                 END AS misinfo_ratio
          FROM extract GROUP BY subreddit)"""
_CANDIDATES = """
cand AS (SELECT domain, score, CAST(row_number() OVER (ORDER BY score DESC, domain) AS INTEGER) AS rank
         FROM (SELECT coalesce(domain, '') AS domain, CAST(sum(score) AS BIGINT) AS score FROM extract
               WHERE subreddit IN (SELECT subreddit FROM ratio WHERE misinfo_ratio > 0.3)
               GROUP BY 1) x)"""

FLAG_LISTED_DOMAINS_SQL = f"WITH {_LINKS} SELECT id, url, subreddit, score, domain, flagged FROM links"
TOP_SUBREDDITS_SQL = f"WITH {_LINKS}, {_TOP} SELECT rank, subreddit, misinfo_score FROM top"
LINKS_IN_SUBREDDITS_SQL = f"WITH {_LINKS}, {_TOP}, {_EXTRACT} SELECT id, url, subreddit, score, domain, flagged FROM extract"
MISINFO_RATIO_SQL = f"WITH {_LINKS}, {_TOP}, {_EXTRACT}, {_RATIO} SELECT * FROM ratio"
CANDIDATE_DOMAINS_SQL = f"WITH {_LINKS}, {_TOP}, {_EXTRACT}, {_RATIO}, {_CANDIDATES} SELECT domain, score, rank FROM cand"
EXTEND_LABELS_SQL = f"""WITH {_LINKS}, {_TOP}, {_EXTRACT}, {_RATIO}, {_CANDIDATES}
SELECT domain, misinfo, false AS is_new FROM domain_labels
UNION ALL
SELECT domain, 'unknown' AS misinfo, true AS is_new FROM cand WHERE domain NOT IN (SELECT domain FROM domain_labels)
"""
MISINFO_DISCOVERY_SQL = f"""WITH {_LINKS}, {_TOP}, {_EXTRACT}, {_RATIO}, {_CANDIDATES}
SELECT domain, score, rank FROM cand WHERE domain NOT IN (SELECT domain FROM domain_labels)
"""
UNION_EXTRACTS_SQL = """
SELECT 'store' AS source, url, subreddit, score FROM submissions WHERE NOT is_self
UNION ALL
SELECT 'csv' AS source, url, subreddit, coalesce(TRY_CAST(score AS INTEGER), TRY_CAST(TRY_CAST(score AS DOUBLE) AS INTEGER)) AS score
FROM post_csv_rows WHERE is_self IS DISTINCT FROM 'True'
"""

DOMAIN_LABEL_COVERAGE_SQL = f"""
WITH lab AS (SELECT domain, max(CASE misinfo WHEN 'true' THEN 3 WHEN 'false' THEN 2 WHEN 'unknown' THEN 1 ELSE 0 END) AS r
             FROM domain_labels GROUP BY domain),
     l AS (SELECT s.subreddit, CAST(s.score AS BIGINT) AS score, lab.r
           FROM submissions s LEFT JOIN lab ON lab.domain = nullif(regexp_extract(s.url, {_HOST}, 1), '')
           WHERE NOT s.is_self)
SELECT subreddit, CAST(sum(score) AS BIGINT) AS total_score,
       CAST(coalesce(sum(score) FILTER (WHERE r = 3), 0) AS BIGINT) AS true_score,
       CAST(coalesce(sum(score) FILTER (WHERE r = 2), 0) AS BIGINT) AS false_score,
       CAST(coalesce(sum(score) FILTER (WHERE r = 1), 0) AS BIGINT) AS unknown_score,
       CAST(coalesce(sum(score) FILTER (WHERE r IS NULL OR r = 0), 0) AS BIGINT) AS unlabelled_score,
       CASE WHEN sum(score) <> 0 THEN (coalesce(sum(score) FILTER (WHERE r = 3), 0)
                                      + coalesce(sum(score) FILTER (WHERE r = 2), 0))::DOUBLE / sum(score) END
           AS labelled_share
FROM l GROUP BY subreddit
"""
