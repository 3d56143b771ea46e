"""Cross-fitted ridge regression in a single pass over the data.

The normal equations consist of sums of products, which are additive across folds. One aggregation
therefore yields every fold's model, whereas fitting them separately would scan the table once per
fold. The size of the system depends only on the terms, not on the number of rows.
"""

import json
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round coefficients so they do not depend on floating-point summation order across tasks.
_DECIMALS = 6


@dataclass(frozen=True)
class Term:
    """A regression term for a non-null ``value`` column, or the constant 1 if it is omitted.

    If ``per`` is set, each value of that column gets a coefficient, feature-hashed into ``slots``
    buckets. ``penalty`` is the L2 regularisation strength: it shrinks the coefficients toward zero
    with roughly the weight of that many rows.
    """

    value: str | None = None
    per: str | None = None
    slots: int = 1
    penalty: float = 1.0


@dataclass(frozen=True)
class CrossFit:
    """One model per held-out fold, followed by a model trained on all ``rows``."""

    terms: Sequence[Term]
    coefficients: np.ndarray
    rows: int

    def predict(self, held_out_fold: Column) -> Column:
        """Return the out-of-fold prediction, using the full model if ``held_out_fold`` is null."""
        models = F.from_json(
            F.lit(json.dumps(self.coefficients.tolist())), "array<array<double>>"
        )
        model = models[F.coalesce(held_out_fold, F.lit(len(self.coefficients) - 1))]
        term_slots = zip(self.terms, _slots(self.terms))
        effects = [
            model[slot] * _column_or_one(term.value) for term, slot in term_slots
        ]
        return reduce(operator.add, effects)


def cross_fit(
    df: DataFrame, terms: Sequence[Term], label_col: str, fold: Column, folds: int
) -> CrossFit:
    """Regress ``label_col`` on an intercept and ``terms``; ``fold`` is each row's 0-based fold."""
    terms = [Term(penalty=1e-9), *terms]
    fold_grams = _sum_products(df, [*terms, Term(label_col)], fold, folds)
    total_gram = fold_grams.sum(axis=0)
    ridge = np.diag(
        np.repeat([term.penalty for term in terms], [term.slots for term in terms])
    )

    def solve(gram: np.ndarray) -> np.ndarray:
        active = np.flatnonzero(np.diag(gram)[:-1])
        coefficients = np.zeros(len(ridge))
        penalised = gram[:-1, :-1] + ridge
        coefficients[active] = np.linalg.solve(
            penalised[np.ix_(active, active)], gram[active, -1]
        )
        return coefficients.round(_DECIMALS)

    models = [solve(total_gram - held_out) for held_out in fold_grams] + [
        solve(total_gram)
    ]
    return CrossFit(terms, np.array(models), rows=round(total_gram[0, 0]))


def _column_or_one(name: str | None) -> Column:
    return F.col(name) if name else F.lit(1.0)


def _slots(terms: Sequence[Term]) -> list[Column]:
    """Return each term's coefficient index for a row."""
    offsets = accumulate((term.slots for term in terms), initial=0)
    return [
        (
            F.pmod(F.hash(term.per), F.lit(term.slots)) + offset
            if term.per
            else F.lit(offset)
        )
        for term, offset in zip(terms, offsets)
    ]


def _sum_products(
    df: DataFrame, terms: Sequence[Term], fold: Column, folds: int
) -> np.ndarray:
    """Compute the Gram matrix (sums of pairwise term products) for each fold."""
    slots = [slot.alias(f"slot_{index}") for index, slot in enumerate(_slots(terms))]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    # Many term pairs multiply the same two columns, so aggregate each distinct product only once.
    factors = {
        pair: tuple(sorted(terms[index].value or "" for index in pair))
        for pair in pairs
    }
    aliases = {
        pair: f"sum_{index}"
        for index, pair in enumerate(dict.fromkeys(factors.values()))
    }
    entries = [
        F.struct(
            F.col(f"slot_{i}").alias("i"),
            F.col(f"slot_{j}").alias("j"),
            F.col(aliases[factors[i, j]]).alias("sum"),
        )
        for i, j in pairs
    ]
    upper_triangle = (
        df.groupBy(fold.alias("fold"), *slots)
        .agg(
            *(
                F.sum(_column_or_one(a) * _column_or_one(b)).alias(name)
                for (a, b), name in aliases.items()
            )
        )
        .select("fold", F.inline(F.array(*entries)))
        .groupBy("fold", "i", "j")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
    )
    num_slots = sum(term.slots for term in terms)
    fold_grams = np.zeros((folds, num_slots, num_slots))
    fold_idx, i, j, sums = (column.to_numpy() for column in upper_triangle.columns)
    fold_grams[fold_idx, i, j] = fold_grams[fold_idx, j, i] = sums
    return fold_grams
