"""Many-query term search over the abstract corpus, all queries in one job.

Documents are folded (diacritics removed, ß to ss, æ to ae, ø to o,
lower-cased) and cut into ``[a-z0-9]+`` tokens.  A query is a list of
clauses; a clause is a list of alternative words; a word is a list of
terms.  A document matches when every clause has a word all of whose terms
occur in it.  The all-words search is the special case of one single-term
word per clause.

Plan, per job:

1. The distinct terms of all queries filter each document's distinct tokens
   before any shuffle.  Spark broadcasts them if they are small.  What is left
   is stored, so the corpus is read and tokenised once.
2. One shuffle deals the documents to blocks of about equal size, and every
   block meets all queries, or a part of them if there are very many.
3. In a block each term has the list of the documents that hold it.  A query
   is answered by intersecting the lists of its terms, shortest first, so its
   time depends on its rarer terms and no (query, document) pair is made that fails to match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmill.functions import matching, text
from litmill.session import stored, work_root

# Terms of documents in a block, about, and queries that it meets at once.
BLOCK_TERMS = 2_000_000
BLOCK_QUERIES = 100_000


def folded_tokens(abstracts: DataFrame) -> Column:
    """Tokens of title and abstract joined by a space."""
    return text.tokens(text.fold(text.document_text("title", "abstract")))


def term_postings(abstracts: DataFrame) -> DataFrame:
    """``(term, pmid, tf)``: one row per distinct term of each document."""
    return (
        abstracts.select("pmid", F.explode(folded_tokens(abstracts)).alias("term"))
        .groupBy("term", "pmid")
        .agg(F.count(F.lit(1)).alias("tf"))
        .select("term", "pmid", F.col("tf").cast("long"))
    )


def document_terms(abstracts: DataFrame) -> DataFrame:
    """Distinct ``(pmid, term)`` of each document, deduplicated within the row (no shuffle)."""
    return abstracts.select("pmid", F.explode(F.array_distinct(folded_tokens(abstracts))).alias("term"))


def term_document_frequency(abstracts: DataFrame) -> DataFrame:
    """Document frequency, collection frequency and document share of every term."""
    n_docs = abstracts.select(F.count(F.lit(1))).scalar()
    stats = term_postings(abstracts).groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf")
    )
    return stats.select(
        "term", F.col("df").cast("long"), F.col("cf").cast("long"), (F.col("df") / n_docs).alias("df_share"),
    )


def frequent_terms(abstracts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` terms found in the most documents, with their document frequency.

    Document frequencies are computed exactly with partial aggregation; the
    top ``k`` is the report's limit.
    """
    stats = document_terms(abstracts).groupBy("term").agg(F.count(F.lit(1)).alias("est_df"))
    return stats.orderBy(F.desc("est_df"), F.asc("term")).limit(k).select("term", F.col("est_df").cast("long"))


# --- query shapes -------------------------------------------------------------


def all_words_clauses(queries: DataFrame) -> DataFrame:
    """``(query, clauses)`` for all-words search: each term is a clause of its own."""
    terms = text.conjunctive_terms(F.col("query"))
    return queries.select(
        "query", F.transform(terms, lambda t: F.array(F.array(t))).alias("clauses")
    )


def any_of_clauses(queries: DataFrame) -> DataFrame:
    """``(query, clauses)`` where words joined by ``or`` are alternatives.

    Parentheses are deleted and the query is split on white space.  A word
    preceded by the word ``or`` joins the clause before it; the ``or`` words
    and words without tokens are dropped.
    """
    words = F.array_remove(F.split(F.regexp_replace(F.col("query"), "[()]", ""), r"\s+"), "")
    exploded = queries.select("query", F.posexplode(words).alias("pos", "word"))
    w = Window.partitionBy("query").orderBy("pos")
    is_or = F.col("word") == "or"
    prev_or = F.coalesce(F.lag(is_or).over(w), F.lit(False))
    starts = F.when(~is_or & ~prev_or, 1).otherwise(0)
    numbered = exploded.withColumn("clause_no", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    word_terms = (
        numbered.filter(~is_or)
        .withColumn("terms", F.array_distinct(text.tokens(text.fold(F.col("word")))))
        .filter(F.size("terms") > 0)
    )
    clauses = (
        word_terms.groupBy("query", "clause_no")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "terms"))).alias("ws"))
        .select("query", "clause_no", F.transform("ws", lambda s: s["terms"]).alias("clause"))
        .groupBy("query")
        .agg(F.array_sort(F.collect_list(F.struct("clause_no", "clause"))).alias("cs"))
        .select("query", F.transform("cs", lambda s: s["clause"]).alias("clauses"))
    )
    return clauses


# --- matching -----------------------------------------------------------------


def materialize(small: DataFrame) -> DataFrame:
    """Write a frame to the checkpoint folder once and read it back.

    Used for the query tables, which several branches of the search plan read;
    they are parsed from the vocabulary once per job.
    """
    spark = small.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        work_root(spark)
    return small.checkpoint(eager=True)


def match_clauses(doc_terms: DataFrame, query_clauses: DataFrame) -> DataFrame:
    """``(query, pmid)`` for every document satisfying every clause of the query.

    ``doc_terms`` holds distinct ``(pmid, term)``; ``query_clauses`` holds
    ``(query, clauses array<array<array<string>>>)``, each word with a term or more.
    Queries without clauses match nothing.
    """
    qc = materialize(query_clauses.filter(F.size("clauses") > 0))
    qterms = qc.select(F.explode(F.flatten(F.flatten("clauses"))).alias("term")).distinct()
    held = stored(doc_terms.join(qterms, "term", "left_semi").select("pmid", "term"), "document-terms")

    blocks = max(held.count() // BLOCK_TERMS + 1, 2 * held.sparkSession.sparkContext.defaultParallelism)
    parts = qc.count() // BLOCK_QUERIES + 1
    block, part = F.pmod(F.xxhash64("pmid"), F.lit(blocks)), F.pmod(F.xxhash64("query"), F.lit(parts))
    documents = held.withColumn("meeting", F.explode(F.sequence(block * parts, block * parts + parts - 1)))
    queries = qc.select("query", F.to_json("clauses").alias("clauses"), F.explode(F.sequence(part, part + (blocks - 1) * parts, F.lit(parts).cast("long"))).alias("meeting"))
    # Matching takes time, not space, so small tasks are not merged.
    met = [side.repartition(blocks * parts, "meeting").groupBy("meeting") for side in (documents, queries)]
    pmid = held.schema["pmid"].dataType.simpleString()
    found = met[0].cogroup(met[1]).applyInArrow(matching.match_block, f"query string, pmids array<{pmid}>")
    return found.select("query", F.explode("pmids").alias("pmid"))


def local_search(abstracts: DataFrame, queries: DataFrame) -> DataFrame:
    """All-words search: documents containing every term of the query."""
    return match_clauses(document_terms(abstracts), all_words_clauses(queries.select("query").distinct()))


def search_any_of_groups(abstracts: DataFrame, queries: DataFrame) -> DataFrame:
    """Search honouring ``or`` alternatives: every clause needs one fully matching word."""
    return match_clauses(document_terms(abstracts), any_of_clauses(queries.select("query").distinct()))


def query_hit_counts(queries: DataFrame, hits: DataFrame, keyword: str = "syndrome") -> DataFrame:
    """Matching pmids per query, 0 for queries without hits, and the keyword flag.

    ``hits`` holds each ``(query, pmid)`` once, as the searches give them, so they are counted where they are.
    """
    counts = hits.groupBy("query").agg(F.count("pmid").alias("hit_count"))
    return (
        queries.select("query").distinct()
        .join(counts, "query", "left")
        .select(
            "query",
            F.coalesce(F.col("hit_count"), F.lit(0)).cast("long").alias("hit_count"),
            text.contains_keyword(F.col("query"), keyword).alias("flagged"),
        )
    )


def hits_by_year(hits: DataFrame, abstracts: DataFrame, current: DataFrame) -> DataFrame:
    """Per query and publication year: matching articles, those with a row in ``current``, and all up to that year.

    Articles without a year form a row of their own, which has no running total.
    """
    articles = abstracts.select("pmid", "pub_year").join(current.select("pmid", F.lit(1).alias("open")), "pmid", "left")
    yearly = hits.join(articles, "pmid").groupBy("query", "pub_year").agg(F.count(F.lit(1)).alias("articles"), F.count("open").alias("with_fulltext"))
    dated = F.when(F.col("pub_year").isNotNull(), F.col("articles"))
    return yearly.withColumn("to_date", F.when(F.col("pub_year").isNotNull(), F.sum(dated).over(Window.partitionBy("query").orderBy("pub_year"))))


def corpus_by_pmid(hits: DataFrame) -> DataFrame:
    """Per hit pmid: its distinct matching queries in binary order and their number."""
    return hits.groupBy("pmid").agg(F.array_sort(F.collect_set("query")).alias("matched_queries")).select(
        "pmid", "matched_queries", F.size("matched_queries").cast("long").alias("n_queries")
    )
