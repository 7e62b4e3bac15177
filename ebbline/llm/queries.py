"""Queries that run each corpus operator on a data directory with the production settings.

Where a result can be expressed in SQL, a DuckDB reference query is defined alongside it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm import recipes
from ebbline.llm.embedding_dedup import embedding_components
from ebbline.llm.nn_descent import NNDescentSettings
from ebbline.llm.packing import pack_documents
from ebbline.llm.quality import with_quality_score
from ebbline.llm.secret_scan import RULES, with_secret_spans
from ebbline.llm.tables import read_corpus_table
from ebbline.llm.token_files import read_documents, write_token_files
from ebbline.llm.top_k import quantize, top_inner_products
from ebbline.llm.toxicity import with_toxicity_score
from ebbline.llm.warc import list_archived_pages, write_warc
from ebbline.session import new_scratch_path


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label edges (cosine >= 0.93), component and keep flag."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_components(embeddings, NNDescentSettings(threshold=0.93))


def _select_predictions(
    scored_df: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_holdout.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label and holdout flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = recipes.train_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    scored_df = with_quality_score(documents, model)
    return _select_predictions(
        scored_df, recipes.is_quality_holdout(), recipes.QUALITY_THRESHOLD
    )


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, sampling rate and copy count in the target mix."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mixture = recipes.fit_language_mixture(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    membership = F.array_max("posteriors").alias("membership")
    return mixture.rates().select(
        "doc_id", "n_tokens", "domain", membership, "rate", "n_copies"
    )


JACCARD_CLASSES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY 1, 2
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = recipes.train_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    scored_df = with_toxicity_score(documents, model)
    return _select_predictions(
        scored_df, recipes.is_toxicity_holdout(), recipes.TOXICITY_THRESHOLD
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC response and revisit records, then list the archived pages."""
    path = new_scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), path, revisit_min_bytes=0)
    return list_archived_pages(spark, path)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through grammar-compressed token files and summarize each one."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), path, recipes.vocabulary()
    )
    n_tokens = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    tokens_df = read_documents(spark, path)
    return tokens_df.select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by quantized inner product for every 50th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.v, d.v)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts and digest, plus all secret spans as a string."""
    documents = read_corpus_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.format_string("%s:%d:%d", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    return with_secret_spans(
        documents, recipes.train_secret_formats(documents), whole_matches=True
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULES
        ],
        F.sha2(serialize_spans(filter_spans(*RULES)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def checksum_pieces(pieces: DataFrame) -> DataFrame:
    """Replace the token ids in the output of ``pack_documents`` with their CRC-32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "repeat_no",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return checksum_pieces(
        pack_documents(documents, recipes.vocabulary(), recipes.SEQUENCE_LENGTH)
    )
