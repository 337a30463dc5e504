"""Score documents for toxicity after restoring their text with `deobfuscation`.

The model is a logistic regression over a learned lexicon of *stems*: whole words, plus word
prefixes that cover inflected and compound forms. Each feature is the length-normalized frequency
of words with that stem, so an incidental match in a long document has little effect.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    Words,
    lengths_to_offsets,
    group_into_lists,
    with_memory_release,
    iter_text_slices,
)
from rollbook.llm.corpus import doc_id_as_long, text_or_empty
from rollbook.llm.deobfuscation import (
    VOCABULARY_SLICE_BYTES,
    CharacterModel,
    restore_texts,
    select_valid_texts,
)
from rollbook.llm.doubtful_tokens import SplitWordTrie, Tokens
from rollbook.operators.partitioning import look_up, lookup_join_batch
from rollbook.workspace import materialize_as_table, scratch_tables

THRESHOLD = 0.5

# Stems are prefixes of these lengths, taken after appending a space to the word. The last length captures whole words.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 40)
_MIN_ODDS_RATIO = 3
_SMOOTHING_WORDS = 100
_L1_PENALTY, _L2_PENALTY = 0.1, 0.003
_GRADIENT_DESCENT_STEPS = 1500
# Weights are quantized to integer multiples of this unit, so sums do not depend on summation order.
_WEIGHT_UNIT = 2.0**-20
_TEXT_EVIDENCE_SCHEMA = "doc_id BIGINT, text_key BIGINT, n_words BIGINT, evidence BIGINT, doubts ARRAY<STRING>"


@dataclass(frozen=True)
class Lexicon:
    """Stems with their weights."""

    stems: tuple[str, ...]
    weights: np.ndarray

    def evidence(self, words: pa.Array) -> np.ndarray:
        """Return the sum of the matching stem weights for each word."""
        return sum(
            np.append(self.weights, 0)[stem_ids]
            for stem_ids in _lookup_stem_indices(words, self.stems)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for restoring text, and a weighted lexicon for scoring it."""

    characters: CharacterModel
    lexicon: Lexicon
    bias: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
    ) -> "ToxicityModel":
        """Fit the character model on all `docs`, and the lexicon on `labels` with columns `doc_id` and `toxic`.

        The lexicon is trained on at most `max_labelled` documents, sampled by a hash of their id. Every predictive
        stem in the sample is a candidate feature, and an L1 penalty selects among them. Null labels are ignored, and
        an id with several labels is toxic if any of them is. An id with several texts counts once. Without toxic
        examples (e.g. on empty input), the lexicon is empty and all scores are low.
        """
        char_model = CharacterModel.fit(docs)
        valid_labels = labels.select(
            doc_id_as_long().alias("doc_id"),
            (F.col("toxic").cast("int") > 0).alias("toxic"),
        ).dropna()
        train_labels = (
            valid_labels.groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
        )
        with scratch_tables(docs.sparkSession) as store:
            train_labels = F.broadcast(store(train_labels.limit(max_labelled)))
            sample = (
                select_valid_texts(docs)
                .join(train_labels, "doc_id", "semi")
                .groupBy("doc_id")
                .agg(F.max("text").alias("text"))
            )
            sample = restore_texts(sample, char_model).join(train_labels, "doc_id")
            stems = _select_predictive_stems(sample)
            examples = _collect_training_examples(sample, stems)
        weights, bias = _fit_logistic_regression(examples, len(stems))
        weights = np.rint(weights / _WEIGHT_UNIT).astype(np.int64)
        return cls(
            char_model,
            Lexicon(tuple(compress(stems, weights > 0)), weights[weights > 0]),
            bias,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= THRESHOLD`, else 0) for each row, including null ids.

    The score is the probability that the full text, of any length, is toxic after `restore_texts` has decoded it
    with the lexicon's stems as a watchlist. Null text is scored as empty. The score depends only on the text, so
    duplicate rows get the same score and other columns are ignored. Empty input gives empty output.
    """
    return _scores(docs, model).select(
        "doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows whose `score_toxicity` score is below `THRESHOLD`, preserving all columns."""
    toxic_keys = (
        _scores(docs, model)
        .filter(F.col("score") >= THRESHOLD)
        .select("doc_id", "text_key")
    )
    keyed_docs = docs.select(
        F.struct("*"), doc_id_as_long(), F.xxhash64(F.make_valid_utf8(text_or_empty()))
    )
    # The toxic keys grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    clean_docs = look_up(
        keyed_docs.toDF("document", *toxic_keys.columns),
        toxic_keys.hint("shuffle_hash"),
        toxic_keys.columns,
        "anti",
    )
    return clean_docs.select("document.*")


def _scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row without shuffling its text. Word scores are additive, so suspect tokens are scored separately."""
    texts = select_valid_texts(docs).withColumn("text_key", F.xxhash64("text"))
    with scratch_tables(docs.sparkSession) as store:
        base_scores = texts.mapInArrow(
            with_memory_release(partial(_score_texts, model.lexicon)),
            _TEXT_EVIDENCE_SCHEMA,
        )
        base_scores = store(
            base_scores.withColumn("row", F.monotonically_increasing_id())
        )
        suspect_tokens = base_scores.select("row", F.explode("doubts").alias("token"))
        decoded = model.characters.decode(suspect_tokens, store)
        deltas = decoded.mapInArrow(
            partial(_score_decoded_tokens, model.lexicon),
            "token STRING, n_words LONG, evidence LONG",
        )
        # Few tokens have a delta. While that table is small enough to broadcast, their many occurrences avoid a shuffle.
        contributions = lookup_join_batch(
            suspect_tokens, store(deltas), ["token"]
        ).unionByName(base_scores, allowMissingColumns=True)

        density = (
            F.sum("evidence")
            * _WEIGHT_UNIT
            * 100
            / (F.sum("n_words") + _SMOOTHING_WORDS)
        )
        score = (1 / (1 + F.exp(-density - model.bias))).alias("score")
        key_columns = [F.max(name).alias(name) for name in ("doc_id", "text_key")]
        return materialize_as_table(
            contributions.groupBy("row").agg(*key_columns, score).drop("row")
        )


def _score_texts(
    lexicon: Lexicon, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the word scores of each text and list its suspect tokens, counting each of those as one zero-weight word."""
    trie = SplitWordTrie(lexicon.stems)
    for batch in iter_text_slices(batches, VOCABULARY_SLICE_BYTES):
        tokens = Tokens.of(batch["text"], trie)
        evidence = (lexicon.evidence(tokens.distinct) * ~tokens.is_doubtful)[
            tokens.uses
        ]
        totals = {
            "n_words": np.diff(tokens.bounds),
            "evidence": np.diff(lengths_to_offsets(evidence)[tokens.bounds]),
        }
        key_columns = {name: batch[name] for name in ("doc_id", "text_key")}
        yield pa.record_batch({**key_columns, **totals, "doubts": tokens.doubts()})


def _score_decoded_tokens(
    lexicon: Lexicon, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield word count and evidence deltas for tokens that do not decode to a single zero-weight word."""
    for batch in batches:
        words = Words.of(batch["words"])
        extra_words = np.diff(words.bounds) - 1
        evidence = np.diff(
            lengths_to_offsets(lexicon.evidence(words.words))[words.bounds]
        )
        deltas = pa.record_batch(
            {"token": batch["token"], "n_words": extra_words, "evidence": evidence}
        )
        yield deltas.filter((extra_words != 0) | (evidence != 0))


def _lookup_stem_indices(words: pa.Array, stems: Sequence[str]) -> Iterator[np.ndarray]:
    """For each stem length, yield the index in `stems` of each word's stem, or -1 if there is none."""
    padded = pc.binary_join_element_wise(words, "", " ")
    vocabulary = pa.array(stems, pa.string())
    lengths = pc.utf8_length(padded).to_numpy()
    for prev_length, length in pairwise([0, *_STEM_LENGTHS]):
        stem_ids = (
            pc.index_in(pc.utf8_slice_codeunits(padded, 0, length), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        yield np.where(lengths > prev_length, stem_ids, -1)


def _compute_stem_densities(
    texts: pa.Array, stems: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, stem index and smoothed frequency per 100 words for each stem in each restored text."""
    words = Words.of(texts)
    encoded = words.words.dictionary_encode()
    word_ids, hits = encoded.indices.to_numpy(), []
    for stem_ids in _lookup_stem_indices(encoded.dictionary, stems):
        positions = np.flatnonzero((stem_ids >= 0)[word_ids])
        hits.append(
            (np.searchsorted(words.bounds, positions, side="right") - 1 << 32)
            + stem_ids[word_ids[positions]]
        )
    pairs, counts = np.unique(np.concatenate(hits), return_counts=True)
    return (
        pairs >> 32,
        pairs.astype(np.int32),
        counts * 100 / (np.diff(words.bounds)[pairs >> 32] + _SMOOTHING_WORDS),
    )


def _select_predictive_stems(sample: DataFrame) -> list[str]:
    """Return stems that occur in multiple toxic documents and raise the odds of toxicity by at least `_MIN_ODDS_RATIO`."""
    base_rate = sample.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    prefixes_sql = ", ".join(f"left(word || ' ', {length})" for length in _STEM_LENGTHS)
    stems_sql = f"array_distinct(flatten(transform(array_distinct(split(text, ' ')), word -> array({prefixes_sql}))))"
    toxic_stems = (
        sample.filter("toxic")
        .selectExpr(f"explode({stems_sql}) AS stem")
        .groupBy("stem")
        .count()
    )
    toxic_counts = dict(toxic_stems.filter("count > 1").collect())
    clean_counts = _count_document_frequencies(
        sample.filter("NOT toxic"), list(toxic_counts)
    )

    threshold = base_rate * _MIN_ODDS_RATIO
    candidates = {
        stem: count
        for stem, count in toxic_counts.items()
        if count * (1 - base_rate) >= clean_counts.get(stem, 0) * threshold
    }
    # Drop a stem if a longer one matches the same toxic documents, since it could only add false positives.
    redundant = {
        stem[:length]
        for stem in candidates
        for length in range(len(stem))
        if candidates.get(stem[:length]) == candidates[stem]
    }
    return sorted(candidates.keys() - redundant)


def _count_document_frequencies(
    sample: DataFrame, stems: Sequence[str]
) -> dict[str, int]:
    """Return the number of documents containing each stem, omitting stems that never occur."""

    def count_stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield pa.record_batch(
                [
                    *np.unique(
                        _compute_stem_densities(batch["text"], stems)[1],
                        return_counts=True,
                    )
                ],
                ["stem", "n"],
            )

    totals = (
        sample.select("text")
        .mapInArrow(count_stems, "stem INT, n BIGINT")
        .groupBy("stem")
        .sum("n")
    )
    return {stems[stem_id]: doc_count for stem_id, doc_count in totals.collect()}


def _collect_training_examples(sample: DataFrame, stems: Sequence[str]) -> pa.Table:
    """Collect the label and the stem densities of each sampled document."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, VOCABULARY_SLICE_BYTES):
            doc_indices, *features = _compute_stem_densities(batch["text"], stems)
            columns = [
                group_into_lists(values, doc_indices, len(batch)) for values in features
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["toxic"], *columns],
                ["doc_id", "toxic", "stems", "densities"],
            )

    schema = "doc_id BIGINT, toxic BOOLEAN, stems ARRAY<INT>, densities ARRAY<DOUBLE>"
    return sample.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")


def _fit_logistic_regression(
    examples: pa.Table, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias using accelerated projected gradient descent."""
    # Append one empty, non-toxic document so the training set is never empty.
    labels = np.append(examples["toxic"].to_numpy(), False).astype(float)
    all_rows = np.arange(len(labels))
    rows = np.append(pc.list_parent_indices(examples["stems"]).to_numpy(), all_rows)
    columns = np.append(
        pc.list_flatten(examples["stems"]).to_numpy(),
        np.full_like(all_rows, num_features),
    )
    values = np.append(
        pc.list_flatten(examples["densities"]).to_numpy(), np.ones_like(labels)
    )

    is_stem = np.arange(num_features + 1) < num_features
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows]) / 4 + _L2_PENALTY
    )
    weights = lookahead = np.zeros(num_features + 1)
    for step in range(_GRADIENT_DESCENT_STEPS):
        errors = _sigmoid(np.bincount(rows, values * lookahead[columns])) - labels
        gradient = (
            np.bincount(columns, values * errors[rows])
            + is_stem * _L1_PENALTY
            + _L2_PENALTY * lookahead
        )
        new_weights = np.maximum(
            lookahead - gradient / curvature, np.where(is_stem, 0, -np.inf)
        )
        weights, lookahead = new_weights, new_weights + (
            new_weights - weights
        ) * step / (step + 3)
    return weights[:-1], float(weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
