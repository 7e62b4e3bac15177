"""Production settings and model training helpers shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.mixing import Mixture, fit_mixture
from ebbline.llm.quality import QualityModel, fit_quality_model
from ebbline.llm.secret_scan import (
    SecretFormats,
    fit_secret_formats,
    extract_rule_credentials,
)
from ebbline.llm.tokens import Vocabulary
from ebbline.llm.toxicity import ToxicityModel, fit_toxicity_model
from ebbline.operators.joins import broadcast_if_small

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
SEQUENCE_LENGTH = 1024
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def vocabulary() -> Vocabulary:
    """Load the production tokenizer from the directory set in ``TOKENIZER_DIR``."""
    return Vocabulary.load(TOKENIZER_FILE, end_id=EOS_TOKEN_ID)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def is_quality_holdout() -> Column:
    """Return whether ``doc_id`` is in the quality model's holdout set (one of five folds)."""
    return _assign_fold(5) == 0


def is_toxicity_holdout() -> Column:
    """Return whether ``doc_id`` is in the toxicity model's holdout set (one of three folds)."""
    return _assign_fold(3) == 1


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model using only the positive labels outside the holdout set."""
    return fit_quality_model(
        documents, labels.filter((F.col("quality") == 1) & ~is_quality_holdout())
    )


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    return fit_toxicity_model(documents, labels.filter(~is_toxicity_holdout()))


def train_secret_formats(documents: DataFrame) -> SecretFormats:
    """Fit secret formats using the corpus's rule matches as labeled credentials."""
    return fit_secret_formats(extract_rule_credentials(documents), documents)


def fit_language_mixture(documents: DataFrame, labels: DataFrame) -> Mixture:
    """Fit the language mixture on the documents in ``labels``, preserving the total token count."""
    examples = documents.join(
        broadcast_if_small(labels.select("doc_id")), "doc_id", "semi"
    )
    examples = examples.select("text", F.col("lang").alias("domain"))
    return fit_mixture(documents, examples, LANGUAGE_WEIGHTS, vocabulary())
