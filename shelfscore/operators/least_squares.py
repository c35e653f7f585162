"""Linear least squares from the Gram matrix X'X, which is aggregated in a single scan regardless of row count."""

from collections.abc import Container, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from shelfscore.operators.reshape import with_empty_groups

# A term is treated as linearly dependent if other terms leave less than this fraction of its sum of squares unexplained.
# Rounding error from summing a few million rows in one task can reach about a tenth of this tolerance.
DEPENDENCE_TOLERANCE = 1e-9

# Primes whose squares fit in a 64-bit integer.
PRIMES = (2**31 - 1, 2**31 - 19)


def cross_products(
    df: DataFrame, terms: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of X'X: each zero-based ``term_no`` and its summed ``products`` with all terms.

    An input row contributes only to the matrix rows of its non-zero terms, which suits sparse genre flags.
    An all-zero term has null products or, when grouping with ``by``, no row in that group.
    """
    term_names = [f"term_{i}" for i in range(len(terms))]
    design_matrix = df.select(
        *by, *(term.alias(name) for term, name in zip(terms, term_names, strict=True))
    )
    factors = design_matrix.select(
        "*", posexplode(array(*term_names)).alias("term_no", "factor")
    )
    products = array(*(F.sum(col("factor") * col(name)) for name in term_names))
    factors = factors.filter(col("factor") != 0)
    if not by:
        factors = with_empty_groups(
            factors, ["term_no"], [(i,) for i in range(len(terms))]
        )
    return factors.groupBy(*by, "term_no").agg(products.alias("products"))


def cross_product_matrices(
    df: DataFrame, terms: Sequence[Column], group_index: Column, num_groups: int
) -> np.ndarray:
    """Return one X'X matrix for each value of ``group_index``, from 0 to ``num_groups - 1``."""
    matrices = np.zeros((num_groups, len(terms), len(terms)))
    for row in cross_products(
        df.withColumn("part_no", group_index), terms, ["part_no"]
    ).collect():
        matrices[row.part_no, row.term_no] = row.products
    return matrices


def cross_product_matrix(df: DataFrame, terms: Sequence[Column]) -> np.ndarray:
    """Return the X'X matrix over all rows."""
    return cross_product_matrices(df, terms, lit(0), 1)[0]


def find_independent_terms(
    gram: np.ndarray, known_independent: Container[int] = ()
) -> list[int]:
    """Return the indices of the terms in X'X that are linearly independent of earlier terms.

    Terms in ``known_independent`` are checked with zero tolerance.
    """
    residual_gram = gram.astype(float)
    independent_terms = []
    for i in range(len(gram)):
        if residual_gram[i, i] > (
            0 if i in known_independent else DEPENDENCE_TOLERANCE * gram[i, i]
        ):
            independent_terms.append(i)
            residual_gram -= np.outer(
                residual_gram[i], residual_gram[i] / residual_gram[i, i]
            )
    return independent_terms


def find_exact_dependencies(gram: np.ndarray) -> tuple[list[int], set[int]]:
    """Return the basis terms (independent of earlier terms) and all perfectly collinear terms of an integer X'X.

    Elimination modulo a prime has no rounding error. It can only fail by treating a multiple of the
    prime as zero, so it runs with two primes and the result with fewer zeros is used.
    """
    results = (
        _gauss_jordan_mod_prime(gram.astype(np.int64) % prime, prime)
        for prime in PRIMES
    )
    return max(results, key=lambda result: tuple(map(len, result)))


def residual_sums_of_squares(gram: np.ndarray) -> np.ndarray:
    """Return the RSS of each term of an integer X'X regressed on all other terms, using one matrix inversion."""
    basis, collinear_terms = find_exact_dependencies(gram)
    rss = np.zeros(len(gram))
    rss[basis] = 1 / _inverse(gram[np.ix_(basis, basis)]).diagonal()
    rss[sorted(collinear_terms)] = 0
    return rss


@dataclass(frozen=True)
class LinearFit:
    """An ordinary least-squares fit on the linearly independent ``terms``; ``inverse`` is the inverse of their X'X."""

    terms: list[int]
    coefficients: np.ndarray
    inverse: np.ndarray
    residual_squares: float


def fit_ols(gram: np.ndarray, target: int, flags: Sequence[int] = ()) -> LinearFit:
    """Regress the ``target`` term of X'X on all other terms, dropping linearly dependent predictors.

    ``flags`` lists the binary (0/1) terms, whose sums are exact. This distinguishes perfectly collinear
    flags from nearly collinear ones, even if only one row in billions breaks the dependency.
    """
    predictors = [i for i in range(len(gram)) if i != target]
    flag_gram = gram[np.ix_(flags, flags)]
    nearly_collinear = set(find_exact_dependencies(flag_gram)[0]) - set(
        find_independent_terms(flag_gram)
    )
    known_independent = {predictors.index(flags[i]) for i in nearly_collinear}
    terms = [
        predictors[i]
        for i in find_independent_terms(
            gram[np.ix_(predictors, predictors)], known_independent
        )
    ]
    inverse = _inverse(gram[np.ix_(terms, terms)])
    coefficients = inverse @ gram[terms, target]
    rss = float(gram[target, target] - coefficients @ gram[terms, target])
    is_perfect_fit = rss <= DEPENDENCE_TOLERANCE * gram[target, target]
    return LinearFit(terms, coefficients, inverse, 0.0 if is_perfect_fit else rss)


def ridge_coefficients(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Fit a ridge regression of the last term of X'X on the others. The first term is the unpenalised intercept."""
    penalty_matrix = np.diag([0.0] + [penalty] * (len(gram) - 2))
    return np.linalg.solve(gram[:-1, :-1] + penalty_matrix, gram[:-1, -1])


def _inverse(gram: np.ndarray) -> np.ndarray:
    norms = np.sqrt(gram.diagonal())
    scale = np.outer(norms, norms)
    return np.linalg.inv(gram / scale) / scale


def _gauss_jordan_mod_prime(
    matrix: np.ndarray, prime: int
) -> tuple[list[int], set[int]]:
    """Run Gauss-Jordan elimination modulo ``prime`` in place, pivoting on the diagonal.

    Afterwards, each dependent term's column holds its coefficients as a linear combination of the basis.
    """
    basis, dependent_terms = [], []
    for i in range(len(matrix)):
        if not matrix[i, i]:
            dependent_terms.append(i)
            continue
        basis.append(i)
        pivot_row = matrix[i] * pow(int(matrix[i, i]), -1, prime) % prime
        nonzero_rows = np.flatnonzero(matrix[:, i])
        matrix[nonzero_rows] = (
            matrix[nonzero_rows] - np.outer(matrix[nonzero_rows, i], pivot_row)
        ) % prime
        matrix[i] = pivot_row
    return basis, {
        *dependent_terms,
        *(i for i in basis if matrix[i, dependent_terms].any()),
    }
