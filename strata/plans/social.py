"""Follow-graph jobs: the current follow edges, a news feed, follower counts and reach.

The graph is derived from the activity log: a ``follow`` or ``unfollow`` event
(type trimmed, any case) with a user and a target is a toggle of the edge
``user_id -> target_id``, and the pair's latest event (by ``event_ts``, then
``log_id``) decides whether the edge exists now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import latest_state_edges, reach_by_hops
from strata.operators.relational import materialised, top_n_per_group
from strata.sources.tables import read_table

FEED_SIZE = 20


def follow_edges(spark: SparkSession, root: str) -> DataFrame:
    """Current edges ``(src, dst)``: follower to followed account."""
    log = read_table(spark, root, "activity_log", ["log_id", "user_id", "target_id", "activity_type", "event_ts"])
    kind = F.lower(F.trim(F.col("activity_type")))
    ev = log.filter(kind.isin("follow", "unfollow") & F.col("user_id").isNotNull() & F.col("target_id").isNotNull())
    return latest_state_edges(ev, "user_id", "target_id", [F.col("event_ts"), F.col("log_id")], kind == "follow")


def social_feed(spark: SparkSession, root: str, size: int = FEED_SIZE) -> DataFrame:
    """Per following user, the ``size`` newest articles by the authors they follow.

    No user can see more than ``size`` articles of one author, so each
    author's list is cut to ``size`` first (a partial top-n before the
    shuffle); a prolific author followed by many users then costs
    ``size`` rows per follower, not their whole catalogue.
    """
    edges = follow_edges(spark, root)
    arts = read_table(spark, root, "articles", ["doc_id", "author_id", "published"]).dropDuplicates(["doc_id"])
    order = [F.col("published").desc_nulls_last(), F.col("doc_id").asc()]
    per_author = top_n_per_group(arts.filter(F.col("author_id").isNotNull()), ["author_id"], order, size, "_p")
    cand = edges.join(per_author, edges["dst"] == per_author["author_id"]).select(
        F.col("src").alias("user_id"), "doc_id", "author_id", "published")
    return top_n_per_group(cand, ["user_id"], order, size, "position")


def follower_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the number of current followers and of accounts it follows (0 when none)."""
    edges = follow_edges(spark, root)
    acc = read_table(spark, root, "accounts", ["user_id"]).dropDuplicates(["user_id"])
    followers = edges.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))
    following = edges.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("following"))
    return (acc.join(followers, "user_id", "left").join(following, "user_id", "left")
            .select("user_id", F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"),
                    F.coalesce("following", F.lit(0)).cast("bigint").alias("following")))


def follow_reach(spark: SparkSession, root: str, hops: int = 3) -> DataFrame:
    """Per user with an outgoing edge, how many others lie at shortest distance 1, 2 and 3."""
    edges = materialised(follow_edges(spark, root))
    reach = reach_by_hops(edges, hops)
    counts = reach.groupBy(F.col("src").alias("user_id")).pivot("hops", list(range(1, hops + 1))).count()
    users = edges.select(F.col("src").alias("user_id")).distinct()
    out = users.join(counts, "user_id", "left")
    return out.select("user_id", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"reach_{h}")
                                   for h in range(1, hops + 1)])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_EDGES = """
edges AS (
  SELECT user_id AS src, target_id AS dst FROM (
    SELECT user_id, target_id, lower(trim(activity_type)) AS kind,
           row_number() OVER (PARTITION BY user_id, target_id ORDER BY event_ts DESC, log_id DESC) AS rn
    FROM activity_log
    WHERE lower(trim(activity_type)) IN ('follow', 'unfollow') AND user_id IS NOT NULL AND target_id IS NOT NULL)
  WHERE rn = 1 AND kind = 'follow')"""

SOCIAL_FEED_SQL = f"""
WITH {_EDGES},
arts AS (SELECT DISTINCT ON (doc_id) doc_id, author_id, published FROM articles),
cand AS (
  SELECT e.src AS user_id, a.doc_id, a.author_id, a.published,
         row_number() OVER (PARTITION BY e.src ORDER BY a.published DESC NULLS LAST, a.doc_id) AS position
  FROM edges e JOIN arts a ON a.author_id = e.dst)
SELECT user_id, doc_id, author_id, published, position::INTEGER AS position FROM cand WHERE position <= 20
"""

FOLLOWER_COUNTS_SQL = f"""
WITH {_EDGES}
SELECT a.user_id,
       (SELECT count(*) FROM edges e WHERE e.dst = a.user_id) AS followers,
       (SELECT count(*) FROM edges e WHERE e.src = a.user_id) AS following
FROM (SELECT DISTINCT user_id FROM accounts) a
"""

FOLLOW_REACH_SQL = f"""
WITH RECURSIVE {_EDGES},
e AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
walk(src, dst, d) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT w.src, e.dst, w.d + 1 FROM walk w JOIN e ON e.src = w.dst WHERE w.d < 3 AND e.dst <> w.src),
best AS (SELECT src, dst, min(d) AS d FROM walk GROUP BY src, dst)
SELECT u.src AS user_id,
       count(*) FILTER (WHERE b.d = 1) AS reach_1,
       count(*) FILTER (WHERE b.d = 2) AS reach_2,
       count(*) FILTER (WHERE b.d = 3) AS reach_3
FROM (SELECT DISTINCT src FROM edges) u LEFT JOIN best b ON b.src = u.src
GROUP BY u.src
"""
