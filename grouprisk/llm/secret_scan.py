"""Secrets in texts: known forms by pattern, others by tests of randomness.

Long tokens that mix letters and digits are tested against the uniform distribution of the
encoding they seem to use. Random keys pass such tests with evenly spread p-values, while
identifiers, paths and made-up words pile up near zero. How many random tokens there are can
therefore be read off the upper half of the p-values, and for each encoding and length the
threshold is the lowest p-value above which the share of other tokens stays below a limit. Where
tokens are too few to show that share, a fixed p-value is the threshold.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprisk.llm.tables import read_table, stored
from grouprisk.session import provide_library

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
#: Alphabets, narrowest first; a token's encoding is the first that holds all its characters.
ENCODINGS = {
    "hex": "0123456789abcdef", "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "abcdefghijklmnopqrstuvwxyz0123456789", "UPPER": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "alphanumeric": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: Share of non-random tokens that a threshold may let in.
FALSE_SHARE = 0.05
#: Lowest p-value that is accepted where there are too few tokens to tell random ones from others.
FLOOR = 0.02
#: Standard errors that are allowed for fall from two, for a single token in a class, to one; with
#: so many tokens they are halfway.
HALFWAY = 50
_BINS = 50

SPAN = "struct<start:int,kind:int,end:int>"
FOUND = f"id long, base array<{SPAN}>, tested array<struct<start:int,end:int,class:int,bin:int,token:long>>"


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assignments, access keys and hexadecimal strings, in order."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def randomness(token: str) -> tuple[str, float] | None:
    """(encoding, p-value) of a token that has letters and digits.

    Three tests look at different regularities: a chi-squared test of how evenly the alphabet is
    used (in at most 8 classes, so that short tokens fill them), a runs test of symbols above and
    below the middle, and the correlation of neighbours. The lowest p-value counts, corrected for
    the choice among three.
    """
    if token.isalpha() or not re.search("[0-9]", token) or not re.search("[A-Za-z]", token):
        return None
    symbols = set(token)
    name = next((n for n, letters in ENCODINGS.items() if symbols <= set(letters)), None)
    if name is None:
        return None
    size, n = len(ENCODINGS[name]), len(token)
    x = np.array([ENCODINGS[name].index(c) for c in token])
    classes = 8 if n >= 40 else 4
    share = np.bincount(np.arange(size) * classes // size, minlength=classes) / size
    seen = np.bincount(x * classes // size, minlength=classes)
    chi2 = float((((seen - n * share) ** 2) / (n * share)).sum())
    # Wilson and Hilferty: the cube root of chi-squared / degrees is about normal.
    k = classes - 1
    z = ((chi2 / k) ** (1 / 3) - (1 - 2 / (9 * k))) / math.sqrt(2 / (9 * k))
    p = [0.5 * math.erfc(z / math.sqrt(2))]
    high = x >= size / 2
    runs, up = 1 + int((high[1:] != high[:-1]).sum()), int(high.sum())
    if 0 < up < n:
        mean = 1 + 2 * up * (n - up) / n
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        p.append(math.erfc(abs(runs - mean) / spread / math.sqrt(2)))
    else:
        p.append(2.0 ** (1 - n))
    centred = x - (size - 1) / 2
    serial = float((centred[1:] * centred[:-1]).sum()) / ((size ** 2 - 1) / 12 * math.sqrt(n - 1))
    p.append(math.erfc(abs(serial) / math.sqrt(2)))
    return name, 1 - (1 - min(p)) ** 3


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, types = list(ENCODINGS), (pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])),
                                     pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("class", pa.int32()), ("bin", pa.int32()),
                                                          ("token", pa.int64())])))
    for batch in batches:
        base, tested = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            spans = known_spans(text)
            base.append([dict(zip(("start", "kind", "end"), s)) for s in spans])
            tested.append([])
            for m in _TOKEN.finditer(text):
                a, b = m.span()
                if any(s < b and a < e for s, _, e in spans) or (found := randomness(m[0])) is None:
                    continue
                length_class = min((b - a).bit_length(), 9)
                tested[-1].append({"start": a, "end": b, "class": names.index(found[0]) * 10 + length_class,
                                   "bin": min(int(found[1] * _BINS), _BINS - 1),
                                   "token": xxhash.xxh3_64_intdigest(m[0]) - 2 ** 63})
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, types[0]), pa.array(tested, types[1])],
                                         ["id", "base", "tested"])


def lowest_bin(counts: np.ndarray, false_share: float) -> int:
    """The lowest accepted bin of a histogram of p-values, at most the middle one.

    The upper half tells how many random tokens there are. A lower bin is left out only if the
    excess over their number exceeds the allowed share by more than the error of the estimate: few
    tokens, or a single one, are accepted down to FLOOR. Bins below that need the opposite, counts
    that show them to be random.
    """
    below = np.arange(_BINS // 2 + 1)
    accepted = counts[::-1].cumsum()[::-1][below]
    lower = 0.5 - below / _BINS
    excess = accepted - 2 * accepted[-1] * (lower + 0.5)
    error = np.sqrt(accepted / (lower + 0.5) * lower * (1 + 2 * lower))
    slack = np.where(below >= FLOOR * _BINS, 1 + HALFWAY / (HALFWAY + accepted[0]), -1) * error
    return int(np.argmax(excess <= false_share * accepted + slack))


def _thresholds(found: DataFrame, false_share: float) -> dict[int, int]:
    """For each class of encoding and length, the lowest bin of p-values that is accepted.

    The histogram counts each distinct token of all documents once, so that copies have no weight;
    its size is bounded by the classes and bins. Each class is judged alone: what else the
    documents hold does not decide whether a rare key is found.
    """
    counts: dict[int, np.ndarray] = {}
    tokens = found.select(F.explode("tested").alias("t")).select("t.class", "t.bin", "t.token").distinct()
    for r in tokens.groupBy("class", "bin").count().collect():
        counts.setdefault(r["class"], np.zeros(_BINS, np.int64))[r["bin"]] = r["count"]
    return {k: lowest_bin(c, false_share) for k, c in counts.items()}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_share: float = FALSE_SHARE) -> DataFrame:
    """Spans of secrets in whole texts, in code points, ends exclusive.

    One row per document: id, base (spans of known forms) and spans (those and the tokens that
    the randomness tests add), both arrays of (start, kind, end) in order; ``kind`` is an index
    of KINDS. Null and empty texts have no spans.
    """
    provide_library(docs.sparkSession)
    found = stored(docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(_scan, FOUND), "secrets")
    least = _thresholds(found, false_share)
    if not least:
        return found.select("id", "base", F.col("base").alias("spans"))
    bins = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
    added = F.transform(F.filter("tested", lambda t: t["bin"] >= F.element_at(bins, t["class"])),
                        lambda t: F.struct(t["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"),
                                           t["end"].alias("end")))
    return found.select("id", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def _listed(spans: str):
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def secret_report(spark, source_dir: str) -> DataFrame:
    """Secrets found in each document."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    count = [F.size(F.array_remove(kinds, k)).cast("long") for k in range(3)]
    count = [(F.size("base") - n).alias(f"n_{name}") for n, name in zip(count, KINDS)]
    return found.select(F.col("id").alias("doc_id"), *count,
                        F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
