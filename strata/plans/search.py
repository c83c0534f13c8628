"""Search jobs over the article corpus and the product catalogue.

Articles may repeat as identical rows; every job counts a ``doc_id`` once.
Bodies may carry HTML, which is stripped before tokenising (titles are
tokenised as they are).  BM25 uses k1 = 1.2 and b = 0.75 with statistics over
the whole corpus, taken before any filter.

Searches scan the articles unless they are given the folder of an index that
``article_index`` wrote; then they read only the postings of their own terms.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions import porter
from strata.functions.text import strip_markup, tokens, trigrams
from strata.operators import search as S
from strata.operators.relational import consecutive_ids, materialised
from strata.session import new_location
from strata.sources.tables import read_table

DEFAULT_QUERY = "ener oster mizenbra"
K1, B = 1.2, 0.75
TEXT_FIELDS = ("title", "body", "category", "tags")


def _articles(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return read_table(spark, root, "articles", cols)


def _article_tokens(field: str) -> Column:
    """The tokens of a text field of the articles; only bodies hold markup, and tags are read as one text."""
    text = F.array_join(field, " ") if field == "tags" else F.col(field)
    return tokens(strip_markup(text) if field == "body" else text)


def _article_terms(spark: SparkSession, root: str, queries: dict[str, str], index: str | None = None) -> DataFrame:
    """Where the terms of each field's query occur: from a written ``index`` if there is one, else by a scan of the articles."""
    terms = {field: S.analysed_terms(spark, query) for field, query in queries.items()}
    if index:
        return S.indexed_terms(spark, index, terms)
    return S.scanned_terms(_articles(spark, root, ["doc_id", *queries]), "doc_id", {f: (_article_tokens(f), t) for f, t in terms.items()})


def _article_scores(spark: SparkSession, root: str, queries: dict[str, str], index: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every matching article with its unrounded BM25 score for each field, null where none matches, and the columns to ``keep``."""
    scores = S.field_scores(_article_terms(spark, root, queries, index), queries, K1, B)
    if not keep:
        return scores
    return scores.join(_articles(spark, root, ["doc_id", *keep]), "doc_id").dropDuplicates(["doc_id"])


def article_search_top10(spark: SparkSession, root: str, query: str = DEFAULT_QUERY, index: str | None = None) -> DataFrame:
    """Top ten English articles with at least 100 views for a free-text body query, by BM25.

    Statistics cover the whole corpus; the language and views filters only
    select candidates afterwards.  The top-k is a distributed
    ``TakeOrderedAndProject`` over the scored rows.
    """
    scored = _article_scores(spark, root, {"body": query}, index, ("lang", "views"))
    cand = scored.filter((F.col("lang") == "en") & (F.col("views") >= 100))
    top = cand.select("doc_id", F.round("body", 6).alias("score")).orderBy(F.desc("score"), F.asc("doc_id")).limit(10)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("doc_id"))).cast("int"))


def article_match(spark: SparkSession, root: str, query: str = DEFAULT_QUERY, index: str | None = None) -> DataFrame:
    """Every article whose body holds a query term, with its BM25 score (6 places)."""
    return _article_scores(spark, root, {"body": query}, index).select("doc_id", F.round("body", 6).alias("score"))


def article_score_explain(spark: SparkSession, root: str, query: str = DEFAULT_QUERY, index: str | None = None) -> DataFrame:
    """Per matching article and query term: tf, df, idf, dl, avgdl and BM25 contribution."""
    rows = S.bm25_contributions(_article_terms(spark, root, {"body": query}, index), K1, B)
    return rows.select("doc_id", "term", F.col("tf").cast("int"), F.col("df").cast("bigint"), "idf",
                       F.col("dl").cast("int"), "avgdl", "contribution")


def article_match_count(spark: SparkSession, root: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Count all distinct articles and those matching the query (``search_count``)."""
    terms = S.analysed_terms(spark, query)
    per_doc = S.per_document(_articles(spark, root, ["doc_id", "body"]), "doc_id", F.col("body"), terms, markup=True)
    return per_doc.agg(F.count(F.lit(1)).alias("n_all"),
                       F.count_if(F.exists("tfs", lambda x: x > 0)).alias("n_match"))


def article_newest_matches(spark: SparkSession, root: str, query: str = "ener", index: str | None = None) -> DataFrame:
    """The 20 newest matching articles (nulls last), then by score and doc_id."""
    scored = _article_scores(spark, root, {"body": query}, index, ("published",)).select(
        "doc_id", "published", F.round("body", 6).alias("score"))
    order = [F.desc_nulls_last("published"), F.desc("score"), F.asc("doc_id")]
    top = scored.orderBy(*order).limit(20)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def article_bool_search(spark: SparkSession, root: str, query: str = "ener oster", index: str | None = None) -> DataFrame:
    """bool query: ``must`` match the body (scored), ``filter`` category 'tech' and views >= 500 (score 0)."""
    scored = _article_scores(spark, root, {"body": query}, index, ("category", "views"))
    must_and_filter = scored.filter((F.col("category") == "tech") & (F.col("views") >= 500))
    return must_and_filter.select("doc_id", F.round("body", 6).alias("score"))


def article_bool_clauses(spark: SparkSession, root: str, must: str = DEFAULT_QUERY, should: str | None = "talo elly",
                         must_not: Column | None = None, only: Column | None = None, index: str | None = None) -> DataFrame:
    """Boolean search: bodies must match ``must``, titles that match ``should`` score higher, and neither
    ``must_not`` (by default releases) nor ``only`` (by default English) changes a score.

    Where ``must_not`` is null nothing is excluded; where ``only`` is null the article fails.
    """
    excluded = F.col("category") == "release" if must_not is None else must_not
    wanted = F.col("lang") == "en" if only is None else only
    queries = {"body": must} | ({"title": should} if should else {})
    scored = _article_scores(spark, root, queries, index, ("category", "lang")).filter(F.col("body").isNotNull())
    score = F.col("body") + (F.coalesce("title", F.lit(0.0)) if should else F.lit(0.0))
    return scored.filter(wanted & ~F.coalesce(excluded, F.lit(False))).select("doc_id", F.round(score, 6).alias("score"))


def _best_field(scores: dict[str, Column]) -> Column:
    return F.round(F.greatest(*(F.coalesce(s, F.lit(0.0)) for s in scores.values())), 6)


def article_multi_match(spark: SparkSession, root: str, query: str = "ener oster",
                        boosts: dict[str, float] | None = None, index: str | None = None) -> DataFrame:
    """Search title (boost 3) and body at once: the best boosted field scores the article.

    Each field keeps its own N, df and avgdl.  The title is tokenised without
    markup stripping.
    """
    boosts = boosts or {"title": 3.0, "body": 1.0}
    scored = _article_scores(spark, root, dict.fromkeys(boosts, query), index)
    return scored.select("doc_id", _best_field({f: F.col(f) * boost for f, boost in boosts.items()}).alias("score"))


def article_search_all_fields(spark: SparkSession, root: str, query: str = "ener tech", index: str | None = None) -> DataFrame:
    """Search every text field at once: the best field's score, and which fields hold a query term."""
    fields = {f: F.col(f) for f in sorted(TEXT_FIELDS)}
    scored = _article_scores(spark, root, dict.fromkeys(fields, query), index)
    matching = F.array_compact(F.array(*(F.when(s.isNotNull(), F.lit(f)) for f, s in fields.items())))
    return scored.select("doc_id", _best_field(fields).alias("score"), matching.alias("fields"))


def storefront_search(spark: SparkSession, root: str, query: str = "ener draness", most: float = 1500) -> DataFrame:
    """Products in stock for at most ``most`` that match in name (counted twice) or description: best match
    first, then best-selling."""
    terms = S.analysed_terms(spark, query)
    products = read_table(spark, root, "products", ["product_id", "product_name", "description", "price", "attributes"])
    found = S.field_scores(S.scanned_terms(products, "product_id", {f: (tokens(F.col(f)), terms) for f in ("product_name", "description")}),
                           ["product_name", "description"], K1, B)
    scored = found.select(F.col("doc_id").alias("product_id"), _best_field({"name": F.col("product_name") * 2, "text": F.col("description")}).alias("score"))
    document = F.try_parse_json("attributes")
    in_stock = (F.schema_of_variant(document).startswith("OBJECT")
                & (F.schema_of_variant(F.try_variant_get(document, "$.in_stock", "variant")) == "BOOLEAN")
                & F.try_variant_get(document, "$.in_stock", "boolean"))
    offered = scored.join(products.filter((F.col("price") <= most) & in_stock).select("product_id"), "product_id")
    sales = read_table(spark, root, "purchase_lines", ["product_id", "quantity"]).groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    rows = offered.join(sales, "product_id", "left").select(
        "product_id", "score", F.coalesce("sold", F.lit(0)).cast("long").alias("sales_count"))
    ranked = consecutive_ids(rows, [F.desc("score"), F.desc("sales_count"), F.asc("product_id")], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def article_function_score(spark: SparkSession, root: str, query: str = DEFAULT_QUERY,
                           now: str = "2026-04-01", index: str | None = None) -> DataFrame:
    """BM25 times log10(1 + 1.2 * views) times a Gaussian decay (scale 30 days, decay 0.5)."""
    scored = _article_scores(spark, root, {"body": query}, index, ("views", "published"))
    popularity = F.log10(F.lit(1.0) + F.lit(1.2) * F.coalesce(F.col("views"), F.lit(1)).cast("double"))
    d = F.abs(F.datediff(F.col("published"), F.to_date(F.lit(now)))).cast("double")
    recency = F.when(F.col("published").isNull(), F.lit(1.0)).otherwise(F.pow(F.lit(0.5), F.pow(d / F.lit(30.0), 2)))
    out = scored.select("doc_id", F.col("body").alias("bm25"), popularity.alias("popularity"), recency.alias("recency"))
    return out.withColumn("score", F.round(F.col("bm25") * F.col("popularity") * F.col("recency"), 6))


def article_phrase(spark: SparkSession, root: str, phrase: str = "the harkamiation", index: str | None = None) -> DataFrame:
    """Articles whose body holds the phrase with its words adjacent and in order, and how often."""
    terms = list(spark.range(1).select(tokens(F.lit(phrase)).alias("t")).first()["t"])
    if index:
        return S.indexed_phrases(spark, index, "body", terms).select("doc_id", F.col("phrase_freq").cast("int"))
    arts = _articles(spark, root, ["doc_id", "body"])
    freq = F.transform(F.array(_article_tokens("body")), lambda toks: S.phrase_frequency(toks, terms))
    found = arts.select("doc_id", F.explode(freq).alias("phrase_freq"))
    return found.filter(F.col("phrase_freq") > 0).dropDuplicates(["doc_id"]).select(
        "doc_id", F.col("phrase_freq").cast("int"))


def article_index(spark: SparkSession, root: str, fields: Iterable[str] = ("title", "body")) -> str:
    """Write the inverted index of the articles and return its folder, which the searches take as ``index``.

    Searches of other fields than title and body need an index with those ``fields``.
    """
    location = new_location(spark, "article_index")
    articles = _articles(spark, root, ["doc_id", *fields]).dropDuplicates(["doc_id"])
    S.write_index(articles, "doc_id", {f: _article_tokens(f) for f in fields}, location)
    return location


def article_index_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the inverted index of titles and bodies and return its postings."""
    return spark.read.parquet(f"{article_index(spark, root)}/postings").select("field", "term", "doc_id", "tf", "dl", "positions")


# The stop words removed by the English chain.
ENGLISH_STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is", "it",
    "no", "not", "of", "on", "or", "such", "that", "the", "their", "then", "there", "these", "they",
    "this", "to", "was", "will", "with",
]


@F.pandas_udf(StringType())
def porter_stem(words: pd.Series) -> pd.Series:
    uniq = {w: porter.stem(w) for w in words.dropna().unique()}
    return words.map(uniq)


def article_terms_english(spark: SparkSession, root: str) -> DataFrame:
    """English analysis of bodies: standard tokens, stop words dropped (positions kept), Porter stems."""
    arts = _articles(spark, root, ["doc_id", "body"]).dropDuplicates(["doc_id"])
    toks = arts.select("doc_id", F.posexplode(tokens(strip_markup(F.col("body")))).alias("pos", "tok"))
    kept = toks.filter(~F.col("tok").isin(ENGLISH_STOP_WORDS))
    stemmed = kept.select("doc_id", "pos", porter_stem("tok").alias("term"))
    return stemmed.groupBy("doc_id", "term").agg(
        F.count(F.lit(1)).cast("int").alias("tf"), F.sort_array(F.collect_list(F.col("pos").cast("int"))).alias("positions"))


def article_analyzer_terms(spark: SparkSession, root: str) -> DataFrame:
    """The terms that each analyzer makes of article titles and bodies, with document and occurrence counts."""
    articles = read_table(spark, root, "articles", ["doc_id", "title", "body"]).dropDuplicates(["doc_id"])
    made = F.array(*(F.struct(F.lit(f).alias("field"), F.lit(a).alias("analyzer"), tokens(F.col(f), a).alias("terms"))
                     for f in ("title", "body") for a in ("standard", "simple", "whitespace", "keyword")))
    # every term once for its occurrence, and the distinct ones once more for their article, so that no aggregate holds the terms of each article
    once = F.inline(F.array(F.struct(F.lit(0).alias("articles"), F.lit(1).alias("n"), F.col("terms").alias("term")),
                            F.struct(F.lit(1).alias("articles"), F.lit(0).alias("n"), F.array_distinct("terms").alias("term"))))
    terms = articles.select(F.inline(made)).select("field", "analyzer", once).withColumn("term", F.explode("term")).filter("term != ''")
    return terms.groupBy("field", "analyzer", "term").agg(F.sum("articles").alias("doc_freq"), F.sum("n").alias("n_occurrences"))


def article_trigrams(spark: SparkSession, root: str) -> str:
    """Write the trigrams of all article bodies as a table sorted by trigram, and return its folder.

    A body of fewer than three characters counts as one trigram.
    """
    location = new_location(spark, "article_trigrams")
    last = F.greatest(F.length("body") - 2, F.lit(1))
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.substring("body", i, 3)))
    rows = _articles(spark, root, ["doc_id", "body"]).filter("body is not null").select("doc_id", F.explode(grams).alias("gram"))
    rows.repartitionByRange("gram", "doc_id").sortWithinPartitions("gram", "doc_id").write.parquet(location)
    return location


def article_infix_like(spark: SparkSession, root: str, pattern: str = "quabel", trigrams_at: str | None = None) -> DataFrame:
    """Bodies containing ``pattern`` anywhere (``LIKE '%pattern%'``, case-sensitive).

    With the folder of a trigram table, only bodies that hold every trigram of the pattern are
    searched; without one, all are. The result is the same.
    """
    arts = _articles(spark, root, ["doc_id", "body"]).filter(F.col("body").contains(pattern))
    if trigrams_at:
        grams = sorted({pattern[i:i + 3] for i in range(len(pattern) - 2)})
        held = F.col("gram").isin(grams) if grams else F.col("gram").contains(pattern)
        candidates = (spark.read.parquet(trigrams_at).filter(held).groupBy("doc_id").agg(F.count_distinct("gram").alias("n"))
                      .filter(F.col("n") >= max(1, len(grams))))
        arts = arts.join(candidates, "doc_id", "left_semi")
    return arts.select("doc_id").distinct()


def product_fulltext(spark: SparkSession, root: str, query: str = "ener oster") -> DataFrame:
    """Natural-language full-text search over name and description, ranked by TF-IDF."""
    terms = S.analysed_terms(spark, query)
    prods = read_table(spark, root, "products", ["product_id", "product_name", "description"])
    text = F.concat_ws(" ", F.coalesce("product_name", F.lit("")), F.coalesce("description", F.lit("")))
    per_doc = materialised(S.per_document(prods, "product_id", text, terms))
    scores = S.tfidf_scores(per_doc, terms)
    return scores.select(F.col("doc_id").alias("product_id"), F.round("score", 6).alias("score"))


def product_name_fuzzy(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Each product's most similar other product by trigram Jaccard similarity (>= threshold).

    Exact set-similarity join by prefix filtering: trigrams get a global order
    (rarest first) and two names can reach Jaccard ``t`` only if they share a
    trigram among the first ``n - ceil(t * n) + 1`` of either, only if their
    sizes are within a factor ``t``, and only if the trigrams left after the
    meeting point can still supply the overlap ``t / (1 + t) * (|a| + |b|)``.
    Candidate pairs come from an equi-join of narrow integer rows on prefix
    trigram ids, are pruned by those bounds and deduplicated, and only then
    meet their full (sorted integer) trigram sets for the exact check.  A
    trigram shared by many prefixes is a heavy join key, which adaptive
    execution splits. Products with the same trigrams are compared as one, so
    equal names form no pairs.
    """
    prods = read_table(spark, root, "products", ["product_id", "product_name"]).filter(F.col("product_name").isNotNull())
    grams = prods.select("product_id", trigrams(F.col("product_name")).alias("g")).filter(F.size("g") > 0)
    flat = grams.select("product_id", F.explode("g").alias("gram"))
    freq = flat.groupBy("gram").agg(F.count(F.lit(1)).alias("f"))
    # integer ids in the global order (rarest first), so sets are sorted int arrays
    ids = consecutive_ids(freq, [F.col("f"), F.col("gram")], "gid").select("gram", F.col("gid").cast("int"))
    products = materialised(flat.join(ids, "gram").groupBy("product_id").agg(F.sort_array(F.collect_list("gid")).alias("s")))
    # from here on a set of trigrams goes by the smallest product_id that has it
    ordered = materialised(products.groupBy("s").agg(F.min("product_id").alias("product_id")))
    n = F.size("s")
    prefix_len = n - F.ceil(F.lit(threshold) * n - F.lit(1e-9)).cast("int") + 1
    with_prefix = ordered.select("product_id", "s", n.alias("n"), F.slice("s", 1, prefix_len).alias("p"))
    rows = with_prefix.select("product_id", "n", F.posexplode("p").alias("i", "e"))
    a = rows.select(*[F.col(c).alias(f"a_{c}") for c in rows.columns])
    b = rows.select(*[F.col(c).alias(f"b_{c}") for c in rows.columns])
    t = F.lit(threshold)
    # overlap needed for Jaccard >= t, and the most a pair meeting at prefix positions (i, j) can reach
    # beyond the trigrams it shares before them; at the pair's first meeting that is an upper bound
    needed = F.ceil(t / (F.lit(1) + t) * (F.col("a_n") + F.col("b_n")) - F.lit(1e-9))
    reachable = F.least(F.col("a_i"), F.col("b_i")) + F.lit(1) + F.least(
        F.col("a_n") - F.col("a_i") - 1, F.col("b_n") - F.col("b_i") - 1)
    cand = (a.join(b, (F.col("a_e") == F.col("b_e")) & (F.col("a_product_id") < F.col("b_product_id"))
                   & (F.col("b_n") >= t * F.col("a_n") - F.lit(1e-9))
                   & (F.col("a_n") >= t * F.col("b_n") - F.lit(1e-9)))
            .filter(reachable >= needed)
            .select(F.col("a_product_id").alias("pa"), F.col("b_product_id").alias("pb")).distinct())
    sets = with_prefix.select("product_id", "s")
    inter = F.size(F.array_intersect("sa", "sb"))
    sim = (cand.join(sets.select(F.col("product_id").alias("pa"), F.col("s").alias("sa")), "pa")
           .join(sets.select(F.col("product_id").alias("pb"), F.col("s").alias("sb")), "pb")
           .select("pa", "pb", (inter / (F.size("sa") + F.size("sb") - inter)).alias("sim"))
           .filter(F.col("sim") >= threshold))
    both = sim.select(F.explode(F.array(
        F.struct(F.col("pa").alias("pa"), F.col("pb").alias("pb"), "sim"),
        F.struct(F.col("pb").alias("pa"), F.col("pa").alias("pb"), "sim"))).alias("x")).select("x.*")
    best = both.groupBy("pa").agg(F.min_by("pb", F.struct(-F.col("sim"), F.col("pb"))).alias("pb"),
                                  F.max("sim").alias("similarity"))
    members = products.join(ordered.withColumnRenamed("product_id", "first"), "s").select("product_id", "first")
    second = members.filter("product_id != first").groupBy("first").agg(F.min("product_id").alias("second"))
    twin = F.when(F.col("product_id") != F.col("first"), F.col("first")).otherwise(F.col("second"))
    matched = members.join(second, "first", "left").join(best.withColumnRenamed("pa", "first"), "first", "left").select(
        "product_id", F.coalesce(twin, "pb").alias("best_match_id"),
        F.when(twin.isNotNull(), 1.0).otherwise(F.round("similarity", 6)).alias("similarity"))
    return matched.filter("best_match_id is not null")


def article_category_terms(spark: SparkSession, root: str) -> DataFrame:
    """Article counts per category term, once as the exact keyword (value as stored) and
    once as analysed terms (standard tokens, lower case), showing how a ``term`` query on
    the keyword differs from a ``match`` on the text.  Each article counts once per bucket."""
    arts = _articles(spark, root, ["doc_id", "category"]).dropDuplicates(["doc_id"]).filter(F.col("category").isNotNull())
    keyword = arts.groupBy(F.col("category").alias("term")).agg(F.count(F.lit(1)).alias("n_docs")) \
        .withColumn("kind", F.lit("keyword"))
    analysed = (arts.select("doc_id", F.explode(F.array_distinct(tokens(F.col("category")))).alias("term"))
                .groupBy("term").agg(F.count(F.lit(1)).alias("n_docs")).withColumn("kind", F.lit("analysed")))
    return keyword.unionByName(analysed).select("kind", "term", "n_docs")


def size_report(spark: SparkSession, root: str, target_bytes: int = 1048576) -> DataFrame:
    """Stored text bytes of distinct articles per raw category, readable units and partitions needed."""
    arts = _articles(spark, root, ["doc_id", "category", "title", "body"]).select(
        "doc_id", "category",
        (F.coalesce(F.octet_length("title"), F.lit(0)) + F.coalesce(F.octet_length("body"), F.lit(0))).alias("b"))
    per = arts.dropDuplicates(["doc_id"]).groupBy("category").agg(F.sum("b").cast("bigint").alias("bytes"))
    bytes_ = F.col("bytes")

    def scaled(k: int):
        return F.round(bytes_.cast("decimal(38,6)") / F.lit(1024 ** k), 0).cast("bigint")

    pretty = (F.when(bytes_ < 10240, F.concat(bytes_.cast("string"), F.lit(" bytes")))
              .when(scaled(1) < 10240, F.concat(scaled(1).cast("string"), F.lit(" kB")))
              .when(scaled(2) < 10240, F.concat(scaled(2).cast("string"), F.lit(" MB")))
              .otherwise(F.concat(scaled(3).cast("string"), F.lit(" GB"))))
    parts = F.greatest(F.ceil(bytes_ / F.lit(target_bytes)).cast("bigint"), F.lit(1).cast("bigint"))
    return per.select("category", "bytes", pretty.alias("pretty"), parts.alias("partitions"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the article jobs return.  Tokens: markup
# stripped, entities decoded once, runs of letters and digits, lower-cased.
# ---------------------------------------------------------------------------

_ARTICLE_TOKENS_SQL = r"""
docs AS (SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY doc_id) AS rn_ FROM articles) WHERE rn_ = 1),
marked AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(body,
      '(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', ' ', 'g'),
      '(?s)<[a-zA-Z/!?][^>]*>', ' ', 'g'),
      '&(amp|lt|gt|quot|nbsp|#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6});', chr(1) || '\1' || chr(1), 'g') AS m_
  FROM docs),
clean AS (
  SELECT * EXCLUDE (m_), array_to_string(list_transform(string_split(m_, chr(1)), lambda x, i: CASE
      WHEN i % 2 = 1 THEN x WHEN x = 'amp' THEN '&' WHEN x = 'lt' THEN '<' WHEN x = 'gt' THEN '>'
      WHEN x = 'quot' THEN '"' WHEN x = 'nbsp' THEN chr(160)
      WHEN x[2] IN ('x', 'X') THEN chr(('0x' || x[3:])::INTEGER) ELSE chr(x[2:]::INTEGER) END), '') AS text_
  FROM marked),
toks AS (
  SELECT *, list_transform(regexp_extract_all(coalesce(text_, ''), '[\p{L}\p{N}]+'), lambda t: lower(t)) AS toks
  FROM clean)"""


def _bm25_sql(terms: list[str]) -> str:
    lits = ", ".join(f"'{t}'" for t in terms)
    return _ARTICLE_TOKENS_SQL + f""",
terms AS (SELECT unnest([{lits}]) AS term),
tf AS (SELECT p.doc_id, t.term, len(list_filter(p.toks, lambda x: x = t.term)) AS tf, len(p.toks) AS dl
       FROM toks p CROSS JOIN terms t),
stats AS (SELECT count(*) FILTER (WHERE len(toks) > 0) AS n, avg(len(toks)) FILTER (WHERE len(toks) > 0) AS avgdl FROM toks),
dfs AS (SELECT term, count(*) FILTER (WHERE tf > 0) AS df FROM tf GROUP BY term),
contrib AS (
  SELECT tf.doc_id, tf.term, tf.tf, d.df, ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) AS idf, tf.dl, s.avgdl
  FROM tf JOIN dfs d USING (term) CROSS JOIN stats s WHERE tf.tf > 0),
contrib2 AS (SELECT *, idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS contribution FROM contrib),
scores AS (SELECT doc_id, sum(contribution) AS score FROM contrib2 GROUP BY doc_id)"""


ARTICLE_SEARCH_TOP10_SQL = "WITH " + _bm25_sql(["ener", "oster", "mizenbra"]) + """
SELECT doc_id, score, CAST(row_number() OVER (ORDER BY score DESC, doc_id) AS INTEGER) AS rank FROM (
  SELECT s.doc_id, round(s.score, 6) AS score FROM scores s JOIN docs d USING (doc_id)
  WHERE d.lang = 'en' AND d.views >= 100 ORDER BY score DESC, doc_id LIMIT 10)
"""

ARTICLE_MATCH_SQL = "WITH " + _bm25_sql(["ener", "oster", "mizenbra"]) + """
SELECT doc_id, round(score, 6) AS score FROM scores
"""

ARTICLE_SCORE_EXPLAIN_SQL = "WITH " + _bm25_sql(["ener", "oster", "mizenbra"]) + """
SELECT doc_id, term, CAST(tf AS INTEGER) AS tf, CAST(df AS BIGINT) AS df, idf, CAST(dl AS INTEGER) AS dl, avgdl, contribution
FROM contrib2
"""

ARTICLE_MATCH_COUNT_SQL = "WITH " + _bm25_sql(["ener", "oster", "mizenbra"]) + """
SELECT (SELECT count(DISTINCT doc_id) FROM articles) AS n_all, (SELECT count(*) FROM scores) AS n_match
"""

ARTICLE_NEWEST_MATCHES_SQL = "WITH " + _bm25_sql(["ener"]) + """
SELECT doc_id, published, score,
       CAST(row_number() OVER (ORDER BY published DESC NULLS LAST, score DESC, doc_id) AS INTEGER) AS position
FROM (SELECT s.doc_id, d.published, round(s.score, 6) AS score FROM scores s JOIN docs d USING (doc_id)
      ORDER BY d.published DESC NULLS LAST, score DESC, doc_id LIMIT 20)
"""

ARTICLE_BOOL_SEARCH_SQL = "WITH " + _bm25_sql(["ener", "oster"]) + """
SELECT s.doc_id, round(s.score, 6) AS score FROM scores s JOIN docs d USING (doc_id)
WHERE d.category = 'tech' AND d.views >= 500
"""



def _field_bm25_sql(table: str, key: str, tokens_by_field: dict[str, str], terms_by_field: dict[str, list[str]]) -> str:
    """BM25 of several fields, each with its own statistics: ``scores`` has the key, field and score."""
    fields = " UNION ALL ".join(f"SELECT {key}, '{f}' AS field, {toks} AS ts, {terms_by_field[f]} AS wanted FROM {table}" for f, toks in tokens_by_field.items())
    return f"""
f AS (SELECT *, len(ts) AS dl FROM ({fields}) WHERE len(ts) > 0),
fs AS (SELECT field, count(*) AS n, avg(dl) AS avgdl FROM f GROUP BY field),
ft AS (SELECT {key}, field, dl, term, len(list_filter(ts, lambda x: x = term)) AS tf FROM (SELECT *, unnest(wanted) AS term FROM f)),
fd AS (SELECT field, term, count(*) AS df FROM ft WHERE tf > 0 GROUP BY field, term),
scores AS (SELECT {key}, field, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
           FROM ft JOIN fd USING (field, term) JOIN fs USING (field) WHERE tf > 0 GROUP BY {key}, field)"""


def _words_sql(text: str) -> str:
    return rf"list_transform(regexp_extract_all(coalesce({text}, ''), '[\p{{L}}\p{{N}}]+'), lambda t: lower(t))"


ARTICLE_MULTI_MATCH_SQL = "WITH " + _ARTICLE_TOKENS_SQL + "," + _field_bm25_sql(
    "toks", "doc_id", {"title": _words_sql("title"), "body": "toks"}, dict.fromkeys(["title", "body"], ["ener", "oster"])) + """
SELECT doc_id, round(max(score * CASE field WHEN 'title' THEN 3 ELSE 1 END), 6) AS score FROM scores GROUP BY doc_id
"""

ARTICLE_BOOL_CLAUSES_SQL = "WITH " + _ARTICLE_TOKENS_SQL + "," + _field_bm25_sql(
    "toks", "doc_id", {"title": _words_sql("title"), "body": "toks"}, {"title": ["talo", "elly"], "body": ["ener", "oster", "mizenbra"]}) + """
SELECT b.doc_id, round(b.score + coalesce(t.score, 0), 6) AS score
FROM (SELECT * FROM scores WHERE field = 'body') b LEFT JOIN (SELECT * FROM scores WHERE field = 'title') t USING (doc_id) JOIN docs d USING (doc_id)
WHERE d.lang = 'en' AND d.category IS DISTINCT FROM 'release'
"""

ARTICLE_SEARCH_ALL_FIELDS_SQL = "WITH " + _ARTICLE_TOKENS_SQL + "," + _field_bm25_sql(
    "toks", "doc_id", {"title": _words_sql("title"), "body": "toks", "category": _words_sql("category"), "tags": _words_sql("array_to_string(tags, ' ')")},
    dict.fromkeys(TEXT_FIELDS, ["ener", "tech"])) + """
SELECT doc_id, round(max(score), 6) AS score, list(field ORDER BY field) AS fields FROM scores GROUP BY doc_id
"""

STOREFRONT_SEARCH_SQL = "WITH " + _field_bm25_sql(
    "products", "product_id", {"name": _words_sql("product_name"), "text": _words_sql("description")}, dict.fromkeys(["name", "text"], ["ener", "draness"])) + """,
best AS (SELECT product_id, round(max(score * CASE field WHEN 'name' THEN 2 ELSE 1 END), 6) AS score FROM scores GROUP BY product_id),
sales AS (SELECT product_id, sum(quantity) AS sold FROM purchase_lines GROUP BY product_id),
offered AS (SELECT product_id, score, CAST(coalesce(sold, 0) AS BIGINT) AS sales_count
            FROM best JOIN products USING (product_id) LEFT JOIN sales USING (product_id)
            WHERE price <= 1500 AND CASE WHEN json_valid(attributes) THEN json_type(attributes) = 'OBJECT' AND json_type(attributes, '$.in_stock') = 'BOOLEAN'
                                         AND json_extract_string(attributes, '$.in_stock') = 'true' END)
SELECT *, CAST(row_number() OVER (ORDER BY score DESC, sales_count DESC, product_id) AS INTEGER) AS rank FROM offered
"""

ARTICLE_FUNCTION_SCORE_SQL = "WITH " + _bm25_sql(["ener", "oster", "mizenbra"]) + """,
f AS (
  SELECT s.doc_id, s.score AS bm25, log10(1 + 1.2 * coalesce(d.views, 1)) AS popularity,
         CASE WHEN d.published IS NULL THEN 1.0
              ELSE pow(0.5, pow(abs(date_diff('day', d.published, DATE '2026-04-01')) / 30.0, 2)) END AS recency
  FROM scores s JOIN docs d USING (doc_id))
SELECT doc_id, bm25, popularity, recency, round(bm25 * popularity * recency, 6) AS score FROM f
"""

ARTICLE_PHRASE_SQL = "WITH " + _ARTICLE_TOKENS_SQL + """
SELECT doc_id, phrase_freq FROM (
  SELECT doc_id, CAST(len(list_filter(range(1, len(toks)), lambda i: toks[i] = 'the' AND toks[i + 1] = 'harkamiation')) AS INTEGER) AS phrase_freq
  FROM toks)
WHERE phrase_freq > 0
"""

ARTICLE_INFIX_LIKE_SQL = """
SELECT DISTINCT doc_id FROM articles WHERE body LIKE '%quabel%'
"""

SIZE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (doc_id) doc_id, category, coalesce(octet_length(encode(title)), 0) + coalesce(octet_length(encode(body)), 0) AS b FROM articles),
g AS (SELECT category, CAST(sum(b) AS BIGINT) AS bytes FROM d GROUP BY category)
SELECT category, bytes,
  CASE WHEN bytes < 10240 THEN bytes::VARCHAR || ' bytes'
       WHEN round(bytes / 1024.0) < 10240 THEN CAST(round(bytes / 1024.0) AS BIGINT)::VARCHAR || ' kB'
       WHEN round(bytes / 1048576.0) < 10240 THEN CAST(round(bytes / 1048576.0) AS BIGINT)::VARCHAR || ' MB'
       ELSE CAST(round(bytes / 1073741824.0) AS BIGINT)::VARCHAR || ' GB' END AS pretty,
  greatest(CAST(ceil(bytes / 1048576.0) AS BIGINT), 1) AS partitions
FROM g
"""

PRODUCT_FULLTEXT_SQL = r"""
WITH p AS (SELECT product_id, list_transform(regexp_extract_all(coalesce(product_name, '') || ' ' || coalesce(description, ''),
             '[\p{L}\p{N}]+'), lambda t: lower(t)) AS toks FROM products),
terms AS (SELECT unnest(['ener', 'oster']) AS term),
tf AS (SELECT p.product_id, t.term, len(list_filter(p.toks, lambda x: x = t.term)) AS tf FROM p CROSS JOIN terms t),
n AS (SELECT count(*) AS n FROM products),
dfs AS (SELECT term, count(*) FILTER (WHERE tf > 0) AS df FROM tf GROUP BY term)
SELECT product_id, round(sum(tf * ln(n.n / dfs.df)), 6) AS score
FROM tf JOIN dfs USING (term) CROSS JOIN n WHERE tf > 0 GROUP BY product_id
"""

ARTICLE_CATEGORY_TERMS_SQL = r"""
WITH d AS (SELECT * FROM (SELECT doc_id, category, row_number() OVER (PARTITION BY doc_id) AS rn_ FROM articles)
           WHERE rn_ = 1 AND category IS NOT NULL)
SELECT 'keyword' AS kind, category AS term, count(*) AS n_docs FROM d GROUP BY category
UNION ALL
SELECT 'analysed', term, count(*) FROM (
  SELECT DISTINCT doc_id, unnest(list_transform(regexp_extract_all(category, '[\p{L}\p{N}]+'), lambda t: lower(t))) AS term
  FROM d) GROUP BY term
"""
