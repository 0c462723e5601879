"""Combine rules that vote or abstain into one probability, without labelled rows.

Each rule votes 1 (good), -1 (bad) or 0 (abstains, which says nothing about the document). Documents are taken as a mixture of one
good class and one class for each kind of fault, since a text full of symbols fails other rules
than one that repeats itself. Expectation-maximisation estimates each class's share and
how often each rule gives each vote on it: a rule earns weight by agreeing with others.
Documents with equal votes are alike to it, so it needs only the number of documents for each
combination of votes: at most 3 to the number of rules, however large the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 60
#: What is expected before any document is seen: the share of good documents, and how often a rule
#: votes -1 and 1 on a good document and on one with the fault that it looks for.
EXPECTED_GOOD = 0.85
EXPECTED_VOTES = (0.05, 0.95)
EXPECTED_ON_FAULT = (0.9, 0.1)
#: Expectations count as this share of the corpus.
EXPECTED_WEIGHT = 0.002


@dataclass(frozen=True)
class VoteModel:
    """For each kind of fault: log odds of good against it before any vote, and what each rule's vote (-1, 1) adds."""

    faults: tuple[tuple[float, tuple[tuple[float, ...], ...]], ...]

    def good(self, votes: tuple[int, ...]) -> float:
        return 1 / (1 + sum(self.against(votes)))

    def against(self, votes: tuple[int, ...]) -> list[float]:
        """How much likelier each kind of fault is than a good document."""
        odds = (bias + sum(w[v > 0] for w, v in zip(weights, votes, strict=True) if v) for bias, weights in self.faults)
        return [math.exp(min(500.0, -x)) for x in odds]

    def probability(self, votes: list[Column]) -> Column:
        """Posterior probability that a document with these votes is good."""
        against = F.lit(1.0)
        for bias, weights in self.faults:
            odds = F.lit(bias)
            for w, v in zip(weights, votes, strict=True):
                odds = odds + F.when(v == -1, w[0]).when(v == 1, w[1]).otherwise(0.0)
            against = against + F.exp(-odds)
        return 1 / against


def count_votes(df: DataFrame, votes: list[str]) -> dict[tuple[int, ...], int]:
    """Documents for each combination of votes; at most 3 ** len(votes) rows reach the driver."""
    return {tuple(r[:-1]): r[-1] for r in df.groupBy(*votes).count().collect()}


def fit_votes(counts: Mapping[tuple[int, ...], int], rules: int) -> VoteModel:
    """Fit the model to the number of documents for each combination of votes; without any, to what is expected."""
    prior = max(1.0, EXPECTED_WEIGHT * sum(counts.values()))
    classes, each = range(rules + 1), range(rules)  # class k has the fault that rule k looks for; the last is good
    share = [(1 - EXPECTED_GOOD) / rules] * rules + [EXPECTED_GOOD]

    def expected() -> tuple[list[float], list[list[list[float]]]]:
        votes = [[EXPECTED_ON_FAULT if k == c else EXPECTED_VOTES for k in each] for c in classes]
        return [prior * s for s in share], [[[prior * s * x for x in v] for v in by_rule] for s, by_rule in zip(share, votes, strict=True)]

    def model() -> VoteModel:
        log = [[[math.log(x / sum(v)) for x in v] for v in by_rule] for by_rule in given]
        return VoteModel(tuple(
            (math.log(mass[-1] / mass[c]), tuple(tuple(g - b for g, b in zip(log[-1][k], log[c][k], strict=True)) for k in each)) for c in each
        ))

    mass, given = expected()
    for _ in range(ROUNDS):
        current = model()
        mass, given = expected()
        for votes, n in counts.items():
            against = current.against(votes)
            for c, likelihood in enumerate([*against, 1.0]):
                part = n * likelihood / (1 + sum(against))
                mass[c] += part
                for k, v in enumerate(votes):
                    if v:
                        given[c][k][v > 0] += part
    return model()
