"""Vector-column arithmetic over ``ARRAY<DOUBLE>`` columns.

When a width is known up front the expressions are unrolled into plain element
arithmetic, which stays inside whole-stage code generation; the generic forms
use Spark's higher-order array functions.  Vectors of unequal length are cut
to the shorter one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from yearcast.functions.text import col_of


def _as_array(v: Column | str | Sequence[float]) -> Column:
    if isinstance(v, (list, tuple)):
        return F.array(*[F.lit(float(x)) for x in v])
    return col_of(v)


def vector_dot(a: Column | str, b: Column | str | Sequence[float]) -> Column:
    """Inner product over the positions both vectors hold."""
    if isinstance(b, (list, tuple)):
        return dot_const(a, b)
    a, b = col_of(a), col_of(b)
    n = F.least(F.size(a), F.size(b))
    prods = F.zip_with(F.slice(a, 1, n), F.slice(b, 1, n), lambda x, y: x * y)
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def dot_const(a: Column | str, w: Sequence[float]) -> Column:
    """Inner product with a constant vector, unrolled into element arithmetic.

    Positions beyond the shorter of the two are ignored.
    """
    a = col_of(a)
    total = F.lit(0.0)
    for i, wi in enumerate(w):
        term = F.when(F.size(a) > i, F.get(a, i) * F.lit(float(wi))).otherwise(F.lit(0.0))
        total = total + term
    return total


def dot_fixed(a: Column | str, w: Sequence[float]) -> Column:
    """Inner product with a constant vector when ``a`` is known to be as wide."""
    a = col_of(a)
    total = F.lit(0.0)
    for i, wi in enumerate(w):
        total = total + a[i] * F.lit(float(wi))
    return total


def vector_scale(v: Column | str, s: Column | float) -> Column:
    """Every element times a scalar."""
    s = s if isinstance(s, Column) else F.lit(float(s))
    return F.transform(col_of(v), lambda x: x * s)


def vector_add(a: Column | str, b: Column | str | Sequence[float]) -> Column:
    """Element-wise sum over the positions both vectors hold."""
    a, b = col_of(a), _as_array(b)
    n = F.least(F.size(a), F.size(b))
    return F.zip_with(F.slice(a, 1, n), F.slice(b, 1, n), lambda x, y: x + y)


def vector_fill(size: int, value: float) -> Column:
    """A constant vector, such as the zero model."""
    return F.array_repeat(F.lit(float(value)), size)


def elements(v: Column | str, width: int) -> list[Column]:
    """The first ``width`` elements of a vector as separate columns."""
    v = col_of(v)
    return [v[i] for i in range(width)]


def poly_terms(n_features: int, degree: int = 2) -> list[tuple[int, ...]]:
    """Monomials of degree 1..``degree`` as index tuples, in expansion order.

    The order is the one of Spark's ``PolynomialExpansion``: for ``(x, y, z)``
    at degree 2 it is x, x², y, xy, y², z, xz, yz, z².
    """
    if n_features == 0:
        return []
    if n_features == 1:
        return [(0,) * k for k in range(1, degree + 1)]
    last = n_features - 1
    out: list[tuple[int, ...]] = []
    # Terms without the last variable come first, then for each power p of the
    # last variable, the lower-degree terms of the others times it.
    rest = poly_terms(n_features - 1, degree)
    out.extend(rest)
    for p in range(1, degree + 1):
        out.append((last,) * p)
        for t in poly_terms(n_features - 1, degree - p):
            out.append(t + (last,) * p)
    return out


def poly_expand(v: Column | str, n_features: int, degree: int = 2) -> Column:
    """Polynomial expansion of a fixed-width vector, no constant term."""
    v = col_of(v)
    cols = []
    for term in poly_terms(n_features, degree):
        e = v[term[0]]
        for i in term[1:]:
            e = e * v[i]
        cols.append(e)
    return F.array(*cols)


def vector_slice(v: Column | str, indices: Sequence[int]) -> Column:
    """Pick positions in the given order, like Spark's ``VectorSlicer``.

    Duplicate or negative indices are rejected when the expression is built;
    a row shorter than the largest index fails at run time.
    """
    idx = list(indices)
    if len(set(idx)) != len(idx):
        raise ValueError(f"duplicate indices in {idx}")
    if any(i < 0 for i in idx):
        raise ValueError(f"negative index in {idx}")
    v = col_of(v)
    if not idx:
        return F.array().cast("array<double>")
    picked = F.array(*[F.get(v, i) for i in idx])
    too_short = F.size(v) <= F.lit(max(idx))
    return F.when(too_short, F.raise_error(F.lit(f"vector too short for indices {idx}"))).otherwise(picked)
