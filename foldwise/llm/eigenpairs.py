"""Compute the leading eigenpairs of a symmetric matrix (Golub and Van Loan, *Matrix Computations*, chapter 8).

The matrix is reduced to tridiagonal form with Householder reflections. Only the requested eigenvalues are located,
by bisection on Sturm counts. Their eigenvectors are computed by inverse iteration and then back-transformed.
"""

import numpy as np

_EPSILON = np.finfo(float).eps
# Eigenvalues closer than this fraction of the matrix norm form a cluster, whose vectors must be reorthogonalised.
_CLUSTER_GAP = 1e-3
# With a shift accurate to machine precision, one iteration nearly converges; the rest refine the result.
_INVERSE_ITERATIONS = 4


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues in descending order and their unit eigenvectors, one per row.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    k = min(k, size)
    if not (k and scale):
        return np.zeros(k), np.eye(k, size)
    diagonal, off_diagonal, reflectors = tridiagonalize(matrix / scale)
    norm = np.abs(diagonal).max() + 2 * np.abs(off_diagonal).max(initial=0)
    eigenvalues = _bisect_eigenvalues(diagonal, off_diagonal, k, norm)
    eigenvectors = _inverse_iteration(diagonal, off_diagonal, eigenvalues, norm)
    for reflector in reversed(reflectors):
        tail = eigenvectors[:, -len(reflector) :]
        tail -= 2 * np.outer(tail @ reflector, reflector)
    signs = np.sign(eigenvectors[np.arange(k), np.abs(eigenvectors).argmax(axis=1)])
    return eigenvalues * scale, eigenvectors * signs[:, None]


def tridiagonalize(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce a symmetric matrix to tridiagonal form. Return its diagonal, off-diagonal and unit Householder vectors."""
    work, reflectors = np.array(matrix, float), []
    for column in range(len(work) - 2):
        subcolumn = work[column + 1 :, column]
        submatrix = work[column + 1 :, column + 1 :]
        if not np.linalg.norm(subcolumn[1:]):
            continue
        # Choose the sign opposite to the leading entry to avoid catastrophic cancellation.
        alpha = -np.copysign(np.linalg.norm(subcolumn), subcolumn[0])
        reflector = subcolumn.copy()
        reflector[0] -= alpha
        reflector /= np.linalg.norm(reflector)
        product = 2 * (submatrix @ reflector)
        product -= (reflector @ product) * reflector
        submatrix -= np.column_stack([reflector, product]) @ np.vstack(
            [product, reflector]
        )
        subcolumn[0] = alpha
        reflectors.append(reflector)
    return work.diagonal().copy(), work.diagonal(-1).copy(), reflectors


def sturm_counts(
    diagonal: np.ndarray, off_diagonal: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues at or below each shift by counting negative pivots of the shifted tridiagonal matrix."""
    min_pivot = np.finfo(float).tiny * max(1.0, np.square(off_diagonal).max(initial=0))
    counts = np.zeros(len(shifts), int)
    pivots = np.ones(len(shifts))
    for entry, off_diagonal_sq in zip(diagonal, np.square(np.append(0, off_diagonal))):
        pivots = entry - shifts - off_diagonal_sq / pivots
        pivots[np.abs(pivots) < min_pivot] = -min_pivot
        counts += pivots < 0
    return counts


def _bisect_eigenvalues(
    diagonal: np.ndarray, off_diagonal: np.ndarray, k: int, norm: float
) -> np.ndarray:
    """Find the ``k`` largest eigenvalues by vectorised bisection, using one interval per eigenvalue."""
    target_indices = len(diagonal) - 1 - np.arange(k)
    low = np.full(k, -2 * norm)
    high = np.full(k, 2 * norm)
    for _ in range(2 * np.finfo(float).nmant):
        middle = (low + high) / 2
        too_high = sturm_counts(diagonal, off_diagonal, middle) > target_indices
        low = np.where(too_high, low, middle)
        high = np.where(too_high, middle, high)
    return high


def _inverse_iteration(
    diagonal: np.ndarray, off_diagonal: np.ndarray, eigenvalues: np.ndarray, norm: float
) -> np.ndarray:
    eigenvectors = np.random.default_rng(0).uniform(
        -1, 1, (len(eigenvalues), len(diagonal))
    )
    cluster_start, shift = 0, np.inf
    for i, eigenvalue in enumerate(eigenvalues):
        if i and eigenvalues[i - 1] - eigenvalue > _CLUSTER_GAP * norm:
            cluster_start = i
        # Keep shifts distinct: equal ones amplify the same direction, leaving only rounding noise after projection.
        shift = min(eigenvalue, shift - 10 * _EPSILON * norm)
        cluster = eigenvectors[cluster_start:i]
        for _ in range(_INVERSE_ITERATIONS):
            vector = _solve_tridiagonal(
                diagonal - shift, off_diagonal, eigenvectors[i], _EPSILON * norm
            )
            for _ in range(2):
                vector -= (cluster @ vector) @ cluster
            eigenvectors[i] = vector / np.linalg.norm(vector)
    return eigenvectors


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray, min_pivot: float
) -> np.ndarray:
    """Solve a nearly singular tridiagonal system by Gaussian elimination with partial pivoting."""
    diagonal = diagonal.tolist()
    off_diagonal = [*off_diagonal.tolist(), 0.0]
    rhs = rhs.tolist()
    # Each row holds three coefficients, starting at the pivot column, followed by its right-hand side.
    upper = []
    row = (diagonal[0], off_diagonal[0], 0.0, rhs[0])
    for i in range(1, len(diagonal)):
        next_row = (off_diagonal[i - 1], diagonal[i], off_diagonal[i], rhs[i])
        pivot, other = (
            (row, next_row) if abs(row[0]) >= abs(next_row[0]) else (next_row, row)
        )
        factor = other[0] / pivot[0] if pivot[0] else 0.0
        upper.append(pivot)
        row = (
            other[1] - factor * pivot[1],
            other[2] - factor * pivot[2],
            0.0,
            other[3] - factor * pivot[3],
        )
    solution = [0.0, 0.0]
    for diag, superdiag1, superdiag2, rhs_value in reversed([*upper, row]):
        pivot = diag if abs(diag) >= min_pivot else np.copysign(min_pivot, diag)
        solution.append(
            (rhs_value - superdiag1 * solution[-1] - superdiag2 * solution[-2]) / pivot
        )
    return np.array(solution[:1:-1])
