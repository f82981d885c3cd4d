"""Score texts for toxicity with a factorization machine over hashed terms.

Terms are lowercased words without punctuation, plus their stems, which let the model generalize to other word forms.
In addition to per-term weights, the model learns pairwise interactions, such as an offensive word co-occurring with the
mention of a group. The most informative terms get dedicated features and the rest use feature hashing, so every term
has a weight and latent factors.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode_outer,
    log,
    shiftright,
    size,
    xxhash64,
    zeroifnull,
)

from rosterdock.llm.batches import (
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    to_valid_utf8,
    bytes_to_texts,
    texts_to_bytes,
    with_arrow_columns,
)
from rosterdock.llm.factorization import (
    TrainingParams,
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from rosterdock.llm.samples import MAX_EXAMPLES, sample_labelled_docs
from rosterdock.llm.words import hash_strings, split_words
from rosterdock.sources.tables import scratch_tables

MAX_TERMS = 2048
NUM_HASHED_FEATURES = 2**16
STEM_LENGTHS = (4, 6)
# Minimum feature value for a term, so that a toxic passage is not diluted in a long text.
MIN_TERM_VALUE = 0.4
_TYPOGRAPHIC_MARKS = "«»‹›“”„‘’‚–—…¡¿"


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and the sorted term hashes for its leading features. The rest use feature hashing."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    settings: TrainingParams = TrainingParams(),
) -> ToxicityModel:
    """Fit a classifier for the ``toxic`` label on the full text of at most ``max_examples`` documents.

    Terms are counted in Spark. The ``max_terms`` most informative get dedicated features; the rest share hashed ones.
    Training is deterministic regardless of partitioning. If there are no labelled documents, the model flags nothing.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        observation, sample = Observation(), sample_labelled_docs(
            docs, labels, "toxic", max_examples
        )
        sample = materialize(
            sample.observe(observation, zeroifnull(avg("label")).alias("toxic_share"))
        )
        terms = _select_informative_terms(
            sample, observation.get["toxic_share"], max_terms
        )
        examples = _with_terms(sample, terms).select(
            "label", xxhash64("text").alias("place"), "columns", "values"
        )
        rows, targets = _collect_examples(materialize(examples))
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            rows,
            targets,
            len(terms) + NUM_HASHED_FEATURES,
            settings,
            NUM_HASHED_FEATURES,
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for the full text, and ``predicted``, which is 1 if the score is at least 0.5.

    Only ``text`` is read; null and empty texts are scored by the model's bias alone. Existing columns with the same
    names are replaced. Rows are scored independently without a shuffle, so duplicate rows get identical results and
    empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> dict:
        scores = model.machine.probability(_vectorize_texts(texts, model.terms)[1])
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_arrow_columns(
        docs, score_batch, "score double, predicted int", to_valid_utf8("text")
    )


def _collect_examples(examples: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect feature rows and labels sorted by ``place``, in up to eight chunks to avoid a second full copy in memory."""
    sort_keys = [("place", "ascending"), ("label", "ascending")]
    index = (
        examples.select("place", "label", size("columns").alias("size"))
        .toArrow()
        .sort_by(sort_keys)
    )
    offsets = lengths_to_offsets(index["size"].to_numpy())
    n_collected = 0
    rows = SparseRows(
        np.empty(offsets[-1], np.int32), np.empty(offsets[-1], np.float32), offsets
    )
    for chunk_id in np.unique(index["place"].to_numpy() >> 61).tolist():
        chunk = (
            examples.filter(shiftright("place", 61) == chunk_id)
            .toArrow()
            .sort_by(sort_keys)
        )
        entries = slice(offsets[n_collected], offsets[n_collected + len(chunk)])
        rows.columns[entries] = flatten_lists(chunk["columns"].combine_chunks())[0]
        rows.values[entries] = flatten_lists(chunk["values"].combine_chunks())[0]
        n_collected += len(chunk)
    return rows, index["label"].to_numpy()


def _select_informative_terms(
    sample: DataFrame, toxic_share: float, max_terms: int
) -> np.ndarray:
    """Select the top terms by chi-square against the overall toxic rate, among those in at least two texts.

    Frequent terms get a bonus because they can matter in interactions even when they are uninformative alone.
    """
    # With a plain explode, Spark would add an empty-array filter and compute the terms twice, in two Python workers.
    counts = (
        _with_terms(sample)
        .select("label", explode_outer("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("texts"), F.sum("label").alias("toxic"))
        .filter("texts > 1 AND term IS NOT NULL")
    )
    variance = col("texts") * max(toxic_share * (1 - toxic_share), 1e-9)
    term_score = (col("toxic") - col("texts") * toxic_share) ** 2 / (
        variance + 1
    ) + log("texts")
    top_terms = (
        counts.orderBy(term_score.desc(), "term").limit(max_terms).select("term")
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _with_terms(sample: DataFrame, vocabulary: np.ndarray | None = None) -> DataFrame:
    def vectorize_batch(texts: pa.Array) -> dict:
        terms, rows = _vectorize_texts(texts, vocabulary)
        flat_arrays = (
            {"terms": terms[rows.columns]}
            if vocabulary is None
            else {"columns": rows.columns, "values": rows.values}
        )
        return {
            name: build_list_array(values, rows.offsets)
            for name, values in flat_arrays.items()
        }

    schema = (
        "terms array<bigint>"
        if vocabulary is None
        else "columns array<int>, values array<float>"
    )
    return with_arrow_columns(sample, vectorize_batch, schema, col("text"))


def _vectorize_texts(
    texts: pa.Array, terms: np.ndarray | None
) -> tuple[np.ndarray, SparseRows]:
    """Return the vocabulary and one sparse row of vocabulary and hashed features per text.

    The vocabulary is ``terms`` if given, otherwise every term hash found in ``texts``.
    """
    punctuation_to_space = np.arange(256, dtype=np.uint8)
    punctuation_to_space[list(string.punctuation.encode())] = ord(" ")
    data, offsets = texts_to_bytes(texts)
    words = split_words(bytes_to_texts(punctuation_to_space[data], offsets))
    normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), _TYPOGRAPHIC_MARKS)
    stems = [
        hash_strings(pc.utf8_slice_codeunits(normalized, 0, length)) + length
        for length in STEM_LENGTHS
    ]
    hashes = np.concatenate([hash_strings(normalized), *stems]).view(np.int64)
    terms = np.unique(hashes) if terms is None else terms
    term_ids = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    columns = np.where(
        term_ids >= 0, term_ids, len(terms) + hashes % NUM_HASHED_FEATURES
    ).reshape(len(stems) + 1, -1)[:, words.codes]
    n_features = len(terms) + NUM_HASHED_FEATURES
    flat_indices, counts = np.unique(
        words.owners * n_features + columns, return_counts=True
    )
    owners, columns = np.divmod(flat_indices, n_features)
    n_words = np.bincount(words.owners, minlength=len(texts))[owners]
    # The square root of term frequency per 100 words gives rows similar L2 norms; smoothing damps very short texts.
    values = np.maximum(np.sqrt(100 * counts / (n_words + 50)), MIN_TERM_VALUE)
    row_offsets = np.searchsorted(owners, np.arange(len(texts) + 1))
    return terms, SparseRows(
        columns.astype(np.int32), values.astype(np.float32), row_offsets
    )
