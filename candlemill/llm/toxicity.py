"""Score text toxicity from the clauses that match the abuse grammar.

A hit's evidence is its lexicon entry's weight times its grammar weight in the clause. Evidence is
summed over all clauses to give the text's log-odds. The sum is linear in the entry weights, so
they can be fitted to labels by logistic regression.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    struct,
    substring,
    when,
    xxhash64,
)

from candlemill.llm.abuse_grammar import (
    ENGLISH_LEXICON,
    HIT,
    INSULT,
    THREAT,
    WORD,
    build_abuse_grammar,
)
from candlemill.llm.arrays import TokenizedTexts, hash_ngrams
from candlemill.llm.frames import Workspace, make_arrow_udf, with_struct_fields

_PRIOR_BIAS, _PRIOR_WEIGHT = -4.0, 2.75
_STEM_LENGTHS = range(3, 11)
_STEM_WILDCARD = "+"
_MAX_ENTRIES = 200
_MAX_PROPOSALS = 10_000
_LEAST_SUPPORT = 3
_PULL_TO_PRIOR = 0.02
_COST_OF_NEW_WEIGHT = 0.5
_SWEEPS = 60

_CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+")
_TOKEN_PATTERN = re.compile(r"[^\W_]+(?:'(?:t|re)\b)?|[,:]")


def _build_prior_weights(classes: Mapping[str, str]) -> dict[str, float]:
    return dict.fromkeys(
        f"{classes.get(INSULT, '')} {classes.get(THREAT, '')}".split(), _PRIOR_WEIGHT
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier defined by word classes and per-entry log-odds. Defaults to the English lexicon.

    An entry in ``weights`` that belongs to no class is treated as an insult. A trailing ``+`` is a
    wildcard that matches any longer word with that stem.
    """

    classes: Mapping[str, str] = field(default_factory=ENGLISH_LEXICON.copy)
    weights: Mapping[str, float] = field(
        default_factory=lambda: _build_prior_weights(ENGLISH_LEXICON)
    )
    bias: float = _PRIOR_BIAS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        classes: Mapping[str, str] = ENGLISH_LEXICON,
    ) -> Self:
        """Learn additional insults and fit all weights on at most ``max_examples`` labelled documents.

        ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1); documents are sampled by a hash of the id.
        Null labels and texts are dropped, conflicting labels resolve to toxic, and near-duplicates
        count once. With no examples, returns the prior model for ``classes``.
        """
        valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
        train_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        train_labels = train_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        labelled = (
            docs.select("doc_id", "text")
            .dropna()
            .join(broadcast(train_labels), "doc_id")
        )
        example = F.max(struct("toxic", "text")).alias("example")
        labelled = labelled.groupBy("doc_id").agg(example).select("example.*")
        with_minhash = labelled.withColumn(
            "family", make_arrow_udf(_compute_min_hashes, "long")("text")
        )

        priors = _build_prior_weights(classes)
        with Workspace(docs.sparkSession) as workspace:
            examples = workspace.store(
                with_minhash.groupBy("family", "toxic").agg(F.min("text").alias("text"))
            )
            entries = [
                *priors,
                *_find_candidate_insults(examples, " ".join(classes.values()).split()),
            ]
            evidence_udf = make_arrow_udf(
                _ClauseMatcher(classes, entries).evidence,
                "array<struct<entry: int, amount: double>>",
            )
            table = examples.select(
                "toxic", "family", evidence_udf("text").alias("evidence")
            ).toArrow()
        bias, weights = _fit_weights(
            table.sort_by([("family", "ascending"), ("toxic", "ascending")]),
            entries,
            priors,
        )
        return cls(classes, weights, bias)

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` and the matched ``clauses``, computed over the full ``text``.

        ``predicted`` is 1 if ``score >= threshold``. Each clause is a character span with its evidence.
        A null or empty text has no clauses and is scored on the bias alone. Existing columns with these
        names are overwritten. All rows and other columns are preserved, and no shuffle is needed.
        """
        matcher = _ClauseMatcher(self.classes, self.weights)
        weights = list(self.weights.values())
        bias = self.bias

        def score_text(text: str | None) -> tuple:
            clauses = [
                (
                    *span,
                    sum(
                        weights[entry_id] * hit_weight
                        for entry_id, hit_weight in hits.items()
                    ),
                )
                for span, hits in matcher.clauses(text or "")
            ]
            score = (
                1 + math.tanh((bias + sum(evidence for *_, evidence in clauses)) / 2)
            ) / 2
            return score, int(score >= threshold), clauses

        score_udf = make_arrow_udf(
            lambda texts: list(map(score_text, texts.to_pylist())),
            "score double, predicted int, clauses array<struct<start: int, end: int, evidence: double>>",
        )
        return with_struct_fields(docs, score_udf("text"))


class _ClauseMatcher:
    """Matches clauses against the grammar. Clauses with no lexicon entry cannot match and are skipped."""

    def __init__(self, classes: Mapping[str, str], entries: Iterable[str]) -> None:
        self._class_of = {
            word: name for name, words in classes.items() for word in words.split()
        }
        self._numbers = {entry: entry_id for entry_id, entry in enumerate(entries)}
        self._grammar = build_abuse_grammar()

    def clauses(self, text: str) -> Iterator[tuple[tuple[int, int], Counter]]:
        """Yield the span of each matched clause and the grammar weight of each entry in it."""
        if not self._mentions_entry(text.lower()):
            return
        for clause in _CLAUSE_PATTERN.finditer(text):
            normalized = (
                clause[0].lower().replace("\N{RIGHT SINGLE QUOTATION MARK}", "'")
            )
            if self._mentions_entry(normalized) and (
                hits := self._hits(_TOKEN_PATTERN.findall(normalized))
            ):
                yield clause.span(), hits

    def evidence(self, texts: pa.Array) -> list[list[tuple[int, float]]]:
        """Return the total grammar weight per entry for each text."""
        totals = (
            sum((hits for _, hits in self.clauses(text)), Counter())
            for text in texts.to_pylist()
        )
        return [list(total.items()) for total in totals]

    def _hits(self, words: list[str]) -> Counter:
        entry_ids = [self._entry_of(word) for word in words]
        hits = Counter()
        if any(entry_id is not None for entry_id in entry_ids):
            default_classes = (
                WORD if entry_id is None else INSULT for entry_id in entry_ids
            )
            symbols = list(map(self._class_of.get, words, default_classes))
            for position, weight in self._grammar.weights_of(HIT, symbols).items():
                hits[entry_ids[position]] += weight
        return hits

    def _entry_of(self, word: str) -> int | None:
        if word in self._numbers or not word[:-1].startswith(self._stems):
            return self._numbers.get(word)
        return self._numbers[
            max(filter(word[:-1].startswith, self._stems), key=len) + _STEM_WILDCARD
        ]

    def _mentions_entry(self, lowercase_text: str) -> bool:
        return (
            bool(self._numbers)
            and next(self._finder.iter(lowercase_text), None) is not None
        )

    @cached_property
    def _stems(self) -> tuple[str, ...]:
        return tuple(
            entry[:-1] for entry in self._numbers if entry.endswith(_STEM_WILDCARD)
        )

    @cached_property
    def _finder(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry in self._numbers:
            automaton.add_word(entry.removesuffix(_STEM_WILDCARD))
        automaton.make_automaton()
        return automaton


def _compute_min_hashes(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash over shingles of up to 12 words. Near-duplicates tend to share it."""
    tokens = TokenizedTexts(texts)
    hashes_by_text = np.split(tokens.hashes(), tokens.offsets[1:-1])
    return pa.array(
        np.array(
            [
                hash_ngrams(hashes, min(len(hashes), 12)).min()
                for hashes in hashes_by_text
            ]
        ).view(np.int64)
    )


def _find_candidate_insults(examples: DataFrame, lexicon_words: list[str]) -> list[str]:
    """Return words and stems that occur mostly in toxic examples, most predictive first."""
    word = col("word")
    toxic = col("toxic")
    total = col("total")
    words = array_distinct(regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0))
    occurrences = examples.select("toxic", explode(words).alias("word"))
    word_counts = occurrences.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), count("*").alias("total")
    )
    stems = (
        when(length(word) > n, concat(substring(word, 1, n), lit(_STEM_WILDCARD)))
        for n in _STEM_LENGTHS
    )
    word_forms = word_counts.filter(~word.isin(lexicon_words)).withColumn(
        "entry", explode(array_compact(array(word, *stems)))
    )
    entry_counts = word_forms.groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    candidates = entry_counts.filter(
        (toxic >= _LEAST_SUPPORT) & (3 * toxic >= 2 * total)
    )
    ranked = candidates.orderBy(
        desc(toxic * F.pow(toxic / total, 4)), desc(length("entry")), "entry"
    )

    entries: list[str] = []
    for (entry,) in ranked.select("entry").take(_MAX_PROPOSALS):
        if len(entries) < _MAX_ENTRIES and not any(
            _has_stem_overlap(entry, other) for other in entries
        ):
            entries.append(entry)
    return entries


def _has_stem_overlap(*entries: str) -> bool:
    """Check whether either of two entries is a wildcard stem that is a prefix of the other."""
    return any(
        stem.endswith(_STEM_WILDCARD) and other.startswith(stem[:-1])
        for stem, other in (entries, entries[::-1])
    )


def _fit_weights(
    table: pa.Table, entries: list[str], priors: Mapping[str, float]
) -> tuple[float, dict[str, float]]:
    """Fit non-negative logistic regression weights by coordinate descent, with an L1 penalty on new entries."""
    labels = table["toxic"].to_numpy()
    evidence = table["evidence"].combine_chunks()
    row_ids = evidence.value_parent_indices().to_numpy()
    entry_ids, values = (column.to_numpy() for column in evidence.flatten().flatten())
    sparse_columns = [
        (row_ids[entry_ids == entry_id], values[entry_ids == entry_id])
        for entry_id in range(len(entries))
    ]
    bias = _PRIOR_BIAS
    weights = np.array([priors.get(entry, 0.0) for entry in entries])
    log_odds = bias + np.bincount(
        row_ids, weights[entry_ids] * values, len(labels)
    ).astype(float)

    def take_newton_step(
        rows: np.ndarray, feature: np.ndarray, penalty_gradient: float, min_step: float
    ) -> float:
        probs = (1 + np.tanh(log_odds[rows] / 2)) / 2
        gradient = (probs - labels[rows]) @ feature + penalty_gradient
        hessian = (probs * (1 - probs)) @ feature**2 + _PULL_TO_PRIOR
        step = float(np.clip(-gradient / hessian, max(min_step, -0.25), 0.25))
        log_odds[rows] += step * feature
        return step

    for _ in range(_SWEEPS):
        for entry_id, entry in enumerate(entries):
            l2_gradient = _PULL_TO_PRIOR * (weights[entry_id] - priors.get(entry, 0.0))
            l1_gradient = 0.0 if entry in priors else _COST_OF_NEW_WEIGHT
            weights[entry_id] += take_newton_step(
                *sparse_columns[entry_id], l2_gradient + l1_gradient, -weights[entry_id]
            )
        bias += take_newton_step(
            np.arange(len(labels)), np.ones(len(labels)), bias - _PRIOR_BIAS, -math.inf
        )
    return bias, {
        entry: weight
        for entry, weight in zip(entries, weights.tolist(), strict=True)
        if weight > 0
    }
