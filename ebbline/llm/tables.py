"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table]).parquet(table_path(data_dir, table))
