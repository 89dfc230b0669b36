"""Leading eigenvectors of a symmetric matrix, found interval by interval (FEAST).

The number of eigenvalues above a value follows from the inertia of the shifted
matrix, which a factorisation with 1x1 and 2x2 pivots gives (Sylvester's law).
So intervals are known to hold a given number of eigenvalues before any is
computed.  For each interval, the projector onto its eigenvectors is a contour
integral of (zI - A)^-1 around it.  Quadrature turns it into a few complex
solves, applied to a small block of vectors; a Rayleigh-Ritz step within the
result gives the eigenvectors, and repeating both makes them exact.  An interval
is finished only when it has as many as its inertia count says.
"""

import numpy as np

# Quadrature points on the upper half of the contour.
POINTS = 8
# Eigenvalues per interval, unless they lie too close to be told apart.
MOST_EACH = 12
# An interval's end as a multiple of its start at most: the contour tells values apart only beside its own width.
WIDEST = 2
# Rounds after which more vectors join the block, since many eigenvalues lie just outside.
PATIENCE = 10
EPS = np.finfo(float).eps
PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, value: float) -> int:
    """How many eigenvalues exceed ``value``: the positive pivots of matrix - value * I."""
    rest = matrix - value * np.eye(len(matrix))
    positive = 0
    while len(rest):
        size = np.abs(rest)
        diagonal = int(size.diagonal().argmax())
        i, j = divmod(int(size.argmax()), len(rest))
        if not size[i, j]:
            break
        if size[diagonal, diagonal] >= PIVOT * size[i, j]:
            taken = [diagonal]
            positive += rest[diagonal, diagonal] > 0
        else:  # a 2x2 pivot has one eigenvalue of each sign
            taken = [i, j]
            positive += 1
        others = np.delete(np.arange(len(rest)), taken)
        side = rest[np.ix_(others, taken)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(taken, taken)], side.T)
        rest = (rest + rest.T) / 2
    return int(positive)


def value_with(matrix: np.ndarray, least: int, most: int, low: float, high: float) -> float:
    """A value below ``high`` with at least ``least`` eigenvalues above it, and at most ``most`` if such a one exists."""
    scale = max(abs(low), abs(high))
    while high - low > 8 * EPS * scale * len(matrix):
        middle = (low + high) / 2
        found = count_above(matrix, middle)
        if least <= found <= most:
            return middle
        low, high = (middle, high) if found > most else (low, middle)
    return low


def in_interval(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high`` and their vectors, as columns."""
    n = len(matrix)
    random = np.random.default_rng(n)
    basis = random.standard_normal((n, min(n, max(count + 8, 2 * count))))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    middle, radius = (low + high) / 2, (high - low) / 2
    shifted = [(middle + radius * t) * np.eye(n) - matrix for t in turns]
    enough, before = 4 * EPS * n * np.abs(matrix).sum(1).max(), np.inf
    for turn in range(1, PATIENCE * (n.bit_length() + 2)):
        solved = (w * t * np.linalg.solve(a, basis) for a, t, w in zip(shifted, turns, weights, strict=True))
        basis = np.linalg.qr(sum(s.real for s in solved))[0]
        values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mixes
        errors = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        inside = np.flatnonzero((values > low) & (values <= high))
        if len(inside) == count:
            worst = errors[inside].max(initial=0)
            if worst <= enough and worst >= before / 2:  # no longer gets better
                return values[inside], basis[:, inside]
            before = worst
        if turn % PATIENCE == 0:
            more = min(n, 2 * basis.shape[1]) - basis.shape[1]
            basis = np.hstack([basis, random.standard_normal((n, more))])
    raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}")


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues by falling size, and their unit vectors as columns.

    Only eigenvalues that differ from zero by more than rounding count; the
    matrix must have no others below zero.
    """
    n = len(matrix)
    bound = float(np.abs(matrix).sum(1).max(initial=0))
    zero = 8 * EPS * n * bound
    wanted = min(most, count_above(matrix, zero)) if bound else 0
    values, vectors = np.zeros(0), np.zeros((n, 0))
    high, done = bound * (1 + 1e-6), 0
    while done < wanted:
        least = min(wanted, done + MOST_EACH)
        low = max(zero, high / WIDEST, value_with(matrix, least, least + MOST_EACH // 2, 0.0, high))
        until = count_above(matrix, low)
        if until > done:
            found = in_interval(matrix, low, high, until - done)
            values, vectors = np.append(values, found[0]), np.hstack([vectors, found[1]])
        high, done = low, until
    if not wanted:
        return values, vectors
    # Once more over all intervals together, so that vectors of different ones are orthogonal too.
    basis = np.linalg.qr(vectors)[0]
    values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:wanted]
    return values[order], (basis @ mixes)[:, order]
