"""Score documents for toxicity by the clauses that a weighted grammar matches, and fit that grammar to labels."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from hailstone import scratch
from hailstone.llm.abuse_grammar import (
    DEFAULT_COSTS,
    INSULT_GRADES,
    WORDS_BY_CLASS,
    ClauseMatcher,
    Grammar,
    normalise_text,
    tokens,
)
from hailstone.llm.batches import split_by_size, values
from hailstone.llm.corpus import (
    DOCUMENT_KEY,
    doc_hash,
    prepare_for_python_udf,
    get_valid_labels,
    encode_utf8,
)
from hailstone.operators.lookup import LookupTable

_CLAUSE_TYPE = pa.struct(
    {"clause": pa.string(), "patterns": pa.list_(pa.string()), "score": pa.float64()}
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "clauses": pa.list_(_CLAUSE_TYPE)})
_STEM_LENGTHS = (4, 5, 6, 7)
# The share of toxic documents, among those that hold a term, which each grade of insult must surely exceed.
_GRADE_PRECISIONS = (0.98, 0.9, 0.7, 0.5)
_WILSON_Z_SCORE = 2.0
_TEXT_BATCH_BYTES = 2**22


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """For every row its ``doc_id``, ``doc_hash``, a ``score`` from 0 to 1, and the matched ``clauses`` behind it.

    The score is the chance that any clause makes the text toxic, or that it is so at the grammar's base rate. It
    depends on the whole text and nothing else. Null and empty texts get the base rate. Every row is scored, also if
    its id is null or repeated, and equal texts tie. Other columns are ignored, and no rows give no rows.
    """

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = ClauseMatcher(grammar)
        for texts in batches:
            verdicts = []
            for text in values(texts):
                clauses = list(matcher.matches(text.decode(errors="replace")))
                verdicts.append(
                    (
                        1
                        - (1 - grammar.base_rate)
                        * math.prod(1 - score for *_, score in clauses),
                        clauses,
                    )
                )
            yield pa.array(verdicts, _RESULT_TYPE)

    judged = prepare_for_python_udf(docs.select("doc_id", "text")).select(
        "doc_id", doc_hash(), judge(encode_utf8()).alias("verdict")
    )
    return judged.select(*DOCUMENT_KEY, "verdict.*")


def fit_grammar(
    docs: DataFrame, labels: DataFrame, *, max_training_rows: int = 20_000
) -> Grammar:
    """Learn further insults, and then the cost of each pattern, from documents that `labels` marks as ``toxic``.

    Words and stems are graded by how surely the documents that hold them are toxic. While the costs are fitted,
    each document meets the grades that all the others would give, so chance finds don't look better than they are.

    At most `max_training_rows` labelled documents are used, those with the lowest hashes, and every term that earns
    a grade in them is kept. Texts stay on the executors. Null and contradictory labels are ignored, texts that share
    an id count once, and without labels the result is the built-in grammar.
    """
    chosen = get_valid_labels(labels, "toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    chosen = LookupTable(
        chosen.orderBy(xxhash64("doc_id"), "doc_id").limit(max_training_rows), "doc_id"
    )
    labelled = chosen.join(docs.select("doc_id", "text"), how="inner").groupBy(
        "doc_id", "label"
    )
    sample, count = scratch.save_and_measure(
        labelled.agg(F.min("text").alias("text")), F.count("*")
    )
    if not count:
        return Grammar()
    evidence = _find_candidate_terms(sample)
    clean, toxic = (
        score_toxicity(
            sample.where(col("label") == label), Grammar(_grade_terms(evidence, label))
        )
        for label in (0, 1)
    )
    return Grammar(_grade_terms(evidence), *_fit_costs(sample, clean.union(toxic)))


def _extract_terms(text: bytes) -> set[str]:
    """The different words of a text, and their stems."""
    words = set(tokens(normalise_text(text.decode(errors="replace"))))
    return words | {
        f"{word[:length]}*"
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    }


def _precision_lower_bound(toxic, clean):
    """The lower end of Wilson's interval for the toxic share, on numbers or on columns."""
    spread_of_count = (
        _WILSON_Z_SCORE
        * (toxic * clean / (toxic + clean + 1e-9) + _WILSON_Z_SCORE**2 / 4) ** 0.5
    )
    return (toxic + _WILSON_Z_SCORE**2 / 2 - spread_of_count) / (
        toxic + clean + _WILSON_Z_SCORE**2
    )


def _grade_terms(
    evidence: list[tuple[str, int, int]], without_label: int | None = None
) -> dict[str, str]:
    """The grade of each term that earns one, if need be after taking away one document of the given label."""
    grades = {}
    for term, toxic, clean in evidence:
        precision = _precision_lower_bound(
            max(0, toxic - (without_label == 1)), max(0, clean - (without_label == 0))
        )
        for grade, least in zip(INSULT_GRADES, _GRADE_PRECISIONS, strict=True):
            if precision > least:
                grades.setdefault(term, grade)
    return grades


def _find_candidate_terms(sample: DataFrame) -> list[tuple[str, int, int]]:
    """The terms that may earn a grade, each with its toxic and clean documents. Words of other classes stay there."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = values(batch["body"])
            labels = batch["label"].to_pylist()
            for portion in split_by_size(
                np.fromiter(map(len, texts), np.int64), _TEXT_BATCH_BYTES
            ):
                holders = Counter(), Counter()
                for text, label in zip(texts[portion], labels[portion], strict=True):
                    holders[label].update(_extract_terms(text))
                for label, counts in enumerate(holders):
                    terms = pa.array(list(counts), pa.string())
                    n = np.fromiter(counts.values(), np.int64)
                    yield pa.record_batch(
                        {"term": terms, "toxic": n * label, "clean": n * (1 - label)}
                    )

    bodies = prepare_for_python_udf(sample).select("label", encode_utf8().alias("body"))
    counted = bodies.mapInArrow(count_terms, "term string, toxic long, clean long")
    totals = counted.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    reserved = [
        word
        for name, words in WORDS_BY_CLASS.items()
        if name != "insult"
        for word in _extract_terms(words.encode())
    ]
    rated = totals.withColumn(
        "at_best", _precision_lower_bound(col("toxic"), expr("greatest(0, clean - 1)"))
    )
    telling = rated.where(
        (col("at_best") > _GRADE_PRECISIONS[-1]) & ~col("term").isin(reserved)
    )
    return sorted(telling.drop("at_best").collect())


def _fit_costs(sample: DataFrame, scored: DataFrame) -> tuple[dict[str, float], float]:
    """Maximise the likelihood of the labels one cost at a time, with a prior that holds each near its default.

    Documents are collected as counts of their kinds of clause, of which the grammar has a fixed number. Returns the
    costs and the base rate.
    """
    clauses = scored.select("doc_id", explode("clauses.patterns").alias("patterns"))
    counts = clauses.groupBy("doc_id", "patterns").count()
    rows = (
        sample.select("doc_id", "label")
        .join(counts, "doc_id", "left")
        .toArrow()
        .sort_by("doc_id")
    )
    _, firsts, documents = np.unique(
        rows["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    uses = np.array(
        [
            [name in (own or ()) for name in DEFAULT_COSTS]
            for own in rows["patterns"].to_pylist()
        ],
        float,
    )
    repeats, is_toxic = (
        rows["count"].fill_null(0).to_numpy(),
        rows["label"].to_numpy()[firsts] == 1,
    )
    unmatched = is_toxic[np.bincount(documents, repeats) == 0]
    uses, documents, repeats = (
        uses[repeats > 0],
        documents[repeats > 0],
        repeats[repeats > 0],
    )
    base_rate = (unmatched.sum() + Grammar().base_rate) / (len(unmatched) + 1)
    prior = np.log(list(DEFAULT_COSTS.values()))

    def loss(log_costs: np.ndarray) -> float:
        by_clause = repeats * np.log(-np.expm1(-uses @ np.exp(log_costs)))
        log_clean = math.log1p(-base_rate) + np.bincount(
            documents, by_clause, len(is_toxic)
        )
        likelihood = (
            log_clean[~is_toxic].sum() + np.log(-np.expm1(log_clean[is_toxic])).sum()
        )
        return round(((log_costs - prior) ** 2).sum() - likelihood, 9)

    best = prior
    for step in np.repeat([1.0, 0.5, 0.25, 0.125], 4):
        for direction in np.eye(len(prior)):
            best = min(
                [best, best - step * direction, best + step * direction], key=loss
            )
    return dict(zip(DEFAULT_COSTS, np.exp(best).tolist(), strict=True)), float(
        base_rate
    )
