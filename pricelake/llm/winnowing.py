"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003), using only built-in functions.

All operations are row-level expressions, so fingerprinting a corpus requires no shuffle.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.corpus import document_id

# A token is a word, or a single character in scripts written without spaces (kana and ideographs).
UNIT_PATTERN = r"[^\s\u3040-\u9FFF]+|[\u3040-\u9FFF]"

# Karp-Rabin hash parameters. Any value below the prime modulus, multiplied by the base, fits in 63 bits.
MODULUS = 2**48 - 59
BASE = 16_411

# Cap k and the window size, because the expression tree grows with both.
_MAX_RUN_LENGTH = 100


def fingerprint_documents(docs: DataFrame, k: int = 5, window: int = 6) -> DataFrame:
    """Return one row per document with its `doc_id` and the `fingerprint` computed by `winnow`."""
    return docs.select(
        document_id(), winnow(F.col("text"), k, window).alias("fingerprint")
    )


def winnow(text: Column, k: int = 5, window: int = 6) -> Column:
    """Compute a text's fingerprint: the zero-based token `position` and `hash` of each selected k-gram, in order.

    Selects the minimum hash from every `window` consecutive k-grams, taking the rightmost on a tie. Texts that
    share `window + k - 1` consecutive tokens therefore share a hash, and overlaps shorter than `k` do not match.
    Case and whitespace are ignored. A text with fewer than `k` tokens forms one k-gram, fewer than `window`
    k-grams form one window, and null or blank text produces an empty fingerprint.
    """
    if not (1 <= k <= _MAX_RUN_LENGTH and 1 <= window <= _MAX_RUN_LENGTH):
        raise ValueError(f"k and window must be from 1 to {_MAX_RUN_LENGTH}")
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(UNIT_PATTERN), 0
    )
    token_hashes = F.transform(
        tokens, lambda token: F.pmod(F.xxhash64(token), F.lit(MODULUS))
    )
    return _let(
        _let(token_hashes, lambda hashes: _gram_hashes(hashes, k)),
        lambda grams: _window_minima(grams, window),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection = F.array_intersect(left["hash"], right["hash"])
    union = F.array_union(left["hash"], right["hash"])
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def intersect_fingerprints(left: Column, right: Column) -> Column:
    """Return the entries of `left` whose hashes also occur in `right`. Their positions locate the matches."""
    common_hashes = F.array_intersect(left["hash"], right["hash"])
    return _let(
        common_hashes,
        lambda hashes: F.filter(
            left, lambda entry: F.array_contains(hashes, entry["hash"])
        ),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated `position:HASH` pairs with hexadecimal hashes."""

    def format_entry(entry: Column) -> Column:
        return F.concat_ws(":", entry["position"].cast("string"), F.hex(entry["hash"]))

    return F.array_join(F.transform(fingerprint, format_entry), " ")


def _gram_hashes(token_hashes: Column, k: int) -> Column:
    """Compute the rolling hash at every position, each by Horner's rule because array functions are stateless."""

    def hash_at(padded: Column, start: Column) -> Column:
        acc = padded[start]
        for offset in range(1, k):
            acc = (acc * BASE + padded[start + offset]) % MODULUS
        return acc

    return _map_sliding_windows(token_hashes, k, 0, hash_at)


def _window_minima(hashes: Column, window: int) -> Column:
    """Select the rightmost minimum hash in each window.

    Each hash is packed into one integer with its distance from the window's right edge, which breaks ties.
    """

    def rightmost_argmin(scaled: Column, start: Column) -> Column:
        min_key = reduce(
            F.least,
            (
                scaled[start + offset] + (window - 1 - offset)
                for offset in range(window)
            ),
        )
        return start + (window - 1) - (min_key % window).cast("int")

    def find_min_positions(scaled: Column) -> Column:
        return F.array_distinct(
            _map_sliding_windows(scaled, window, MODULUS * window, rightmost_argmin)
        )

    positions = _let(
        F.transform(hashes, lambda gram_hash: gram_hash * window), find_min_positions
    )
    return F.transform(
        positions,
        lambda position: F.struct(
            position.alias("position"), hashes[position].alias("hash")
        ),
    )


def _map_sliding_windows(
    values: Column, width: int, pad_value: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(values, start)` to each sliding window of `width` values.

    Shorter arrays are padded to one full window. Empty arrays produce no windows.
    """
    padded = F.concat(
        values, F.array_repeat(F.lit(pad_value).cast("long"), width - F.size(values))
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size(values) - width, F.lit(0)))
    starts = F.when(F.size(values) > 0, starts).otherwise(F.array().cast("array<int>"))
    return _let(
        padded, lambda array: F.transform(starts, lambda start: func(array, start))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be recomputed for every element."""
    return F.transform(F.array(value), body)[0]
