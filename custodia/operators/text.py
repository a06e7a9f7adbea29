"""Token, vocabulary and TF-IDF tables of charge descriptions.

Documents are charges (one per ``(booking_id, charge_pos)``).  The
vocabulary is capped at ``max_terms`` by design, so it is small and of
known size: it is picked with a top-k (per-partition top-k, then a merge of
at most ``max_terms`` rows per partition) and broadcast into the joins that
count terms.  Document frequencies and the document count come from
ordinary partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions import text as T
from custodia.operators.charges import CHARGES_FLAT_SQL, LABEL_CHARGES_SQL
from custodia.session import ship_package

DOC = ("booking_id", "charge_pos")
# Size of the classifier vocabulary.
MAX_TERMS = 500


def charge_tokens(flat: DataFrame, stop_words=()) -> DataFrame:
    """Normalised tokens of every flat charge; NULL description, NULL tokens."""
    tokens = T.remove_words(T.tokenize(T.normalize_text(F.col("description"))), stop_words)
    return flat.select(*DOC, F.when(F.col("description").isNotNull(), tokens).alias("tokens"))


def stem_tokens(tokens: DataFrame) -> DataFrame:
    """Replace every token by its Porter stem, keeping order and repeats."""
    ship_package(tokens.sparkSession)
    return tokens.select(*DOC, T.stem_tokens(F.col("tokens")).alias("tokens"))


def vocabulary(tokens: DataFrame, max_terms: int = MAX_TERMS, weight: str | None = None) -> DataFrame:
    """The ``max_terms`` most frequent terms, ties broken by term.

    ``weight`` names a column with how often each row counts, once by default.
    """
    times = F.col(weight) if weight else F.lit(1)
    freq = (
        tokens.where(F.col("tokens").isNotNull())
        .select(F.explode("tokens").alias("term"), times.alias("times"))
        .groupBy("term")
        .agg(F.sum("times").alias("freq"))
    )
    return freq.orderBy(F.col("freq").desc(), F.col("term").asc()).limit(max_terms)


def term_counts(tokens: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Per document, the count of each vocabulary term it contains."""
    vocab = vocabulary(tokens, max_terms).select("term")
    return (
        tokens.where(F.col("tokens").isNotNull())
        .select(*DOC, F.explode("tokens").alias("term"))
        .join(F.broadcast(vocab), "term")
        .groupBy(*DOC, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def tfidf_weights(tokens: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """tf * (ln((1 + N) / (1 + df)) + 1), with no row normalisation.

    N counts every document with tokens, including those left without a
    vocabulary term.
    """
    counts = term_counts(tokens, max_terms)
    n_docs = tokens.where(F.col("tokens").isNotNull()).agg(F.count(F.lit(1)).alias("_n"))
    doc_freq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df")).withColumn("_k", F.lit(1))
    idf = doc_freq.join(F.broadcast(n_docs.withColumn("_k", F.lit(1))), "_k").select(
        "term", (F.log((1 + F.col("_n")) / (1 + F.col("_df"))) + 1).alias("_idf")
    )
    # At most max_terms rows: the vocabulary bounds the broadcast.
    return counts.join(F.broadcast(idf), "term").select(
        *DOC, "term", (F.col("tf") * F.col("_idf")).alias("weight")
    )


def bucketed_rank(df: DataFrame, groups, order, buckets: int = 1024) -> DataFrame:
    """Add ``_rank``, 1..n within ``groups`` in (bucket, ``order``) order.

    Rows are spread over ``buckets`` hash buckets per group; bucket sizes
    give offsets and rows are ranked inside their bucket.  A group with a
    third of all rows is still ranked by many tasks, not one.
    """
    groups = list(groups)
    with_bucket = df.withColumn("_b", F.pmod(F.col(order), F.lit(buckets)))
    sizes = with_bucket.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # groups x buckets rows at most.
    offsets = sizes.select(
        *groups, "_b",
        (F.sum("_n").over(Window.partitionBy(*groups).orderBy("_b")) - F.col("_n")).alias("_off"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("_size"),
    )
    ranked = with_bucket.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*groups, "_b").orderBy(order, *DOC))
    )
    return ranked.join(F.broadcast(offsets), [*groups, "_b"]).withColumn(
        "_rank", F.col("_off") + F.col("_r")
    ).drop("_b", "_r", "_off")


def stratified_split(labelled: DataFrame, label: str = "violent", test: float = 0.3, seed: int = 13) -> DataFrame:
    """A reproducible split keeping the share of each ``label`` class.

    Each class of size c gets round(c * test) test rows: those first in a
    seeded hash order, so the split depends on seed and content only.
    """
    keyed = labelled.where(F.col(label).isNotNull()).withColumn(
        "_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in DOC])
    )
    ranked = bucketed_rank(keyed, [label], "_h")
    is_test = F.col("_rank") <= F.round(F.col("_size") * F.lit(test))
    return ranked.select(*DOC, label, is_test.alias("is_test"))


def booking_documents(labelled: DataFrame) -> DataFrame:
    """One document per booking: descriptions in charge order, any-labels."""
    ordered = F.array_sort(F.collect_list(F.struct("charge_pos", "description")))
    return labelled.groupBy("booking_id").agg(
        F.array_join(
            F.transform(F.filter(ordered, lambda c: c["description"].isNotNull()), lambda c: c["description"]),
            " ",
        ).alias("description"),
        F.bool_or("drug").alias("drug"),
        F.bool_or("violent").alias("violent"),
    )


CHARGE_TOKENS_SQL = f"""
SELECT booking_id, charge_pos,
  CASE WHEN description IS NULL THEN NULL ELSE
    regexp_extract_all(
      regexp_replace(
        regexp_replace(
          regexp_replace(replace(lower(description), '/', ' '), '[^\\p{{L}}\\p{{Nd}}_\\s]', '', 'g'),
          '\\p{{Nd}}+', ' num ', 'g'),
        'cntl|cntrd|contld|contrld', 'controlled', 'g'),
      '[\\p{{L}}\\p{{Nd}}_]+')
  END AS tokens
FROM ({CHARGES_FLAT_SQL})
"""

_TERMS_SQL = f"""
SELECT booking_id, charge_pos, UNNEST(tokens) AS term FROM ({CHARGE_TOKENS_SQL}) WHERE tokens IS NOT NULL
"""

TERM_COUNTS_SQL = f"""
WITH terms AS ({_TERMS_SQL}),
vocab AS (SELECT term FROM terms GROUP BY term ORDER BY COUNT(*) DESC, term ASC LIMIT 500)
SELECT booking_id, charge_pos, term, COUNT(*) AS tf
FROM terms JOIN vocab USING (term) GROUP BY booking_id, charge_pos, term
"""

TFIDF_WEIGHTS_SQL = f"""
WITH tc AS ({TERM_COUNTS_SQL}),
n AS (SELECT COUNT(*) AS n FROM ({CHARGE_TOKENS_SQL}) WHERE tokens IS NOT NULL),
d AS (SELECT term, COUNT(*) AS df FROM tc GROUP BY term)
SELECT booking_id, charge_pos, term, tf * (ln((1 + n.n) / (1 + d.df)) + 1) AS weight
FROM tc JOIN d USING (term), n
"""

BOOKING_DOCUMENTS_SQL = f"""
SELECT booking_id,
  COALESCE(string_agg(description, ' ' ORDER BY charge_pos) FILTER (WHERE description IS NOT NULL), '') AS description,
  bool_or(drug) AS drug, bool_or(violent) AS violent
FROM ({LABEL_CHARGES_SQL}) GROUP BY booking_id
"""
