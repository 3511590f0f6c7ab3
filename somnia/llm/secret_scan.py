"""Find secrets in texts: fixed patterns, and a character network over all other candidates.

A candidate is any long run of key-like characters.  A
convolutional network reads the whole candidate with the text around it.  It
learns from labelled findings, its probabilities are calibrated, and its
threshold keeps a required share of the labelled secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnia.llm.tables import spread_sample

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

CONTEXT = 24
WIDTH = 5
FILTERS = 16
CHANNELS = 8
MAX_FINDINGS = 10_000
# Longest candidate to learn from; longer ones are judged all the same.
LONGEST_LEARNT = 4096
# Characters of a candidate that are read at once.
SLICE = 1 << 14
LEAST_RECALL = 0.98
FINDING = "struct<kind: string, start: int, end: int>"


def pattern_findings(text: str) -> list[tuple[str, int, int]]:
    """Secrets with a fixed form, as (kind, start, end) in characters, by start and then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return in_order(found)


def in_order(found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _CANDIDATE.finditer(text)]


def touched(spans: list[tuple[int, int]], known: list[tuple[str, int, int]]) -> np.ndarray:
    """Whether each span shares a character with any of the known findings, which are in order of their start."""
    if not spans or not known:
        return np.zeros(len(spans), bool)
    starts, ends = np.array([f[1:] for f in known]).T
    furthest = np.concatenate([[0], np.maximum.accumulate(ends)])
    first, last = np.array(spans).T
    return furthest[np.searchsorted(starts, last)] > first


def window(text: str, start: int, end: int) -> str:
    """The whole candidate with ``CONTEXT`` characters on either side."""
    return text[max(0, start - CONTEXT) : start].rjust(CONTEXT, "\0") + text[start:end] + text[end : end + CONTEXT].ljust(CONTEXT, "\0")


def _flags(text: str, start: int = 0, stop: int | None = None) -> np.ndarray:
    """A row for each character of a window from ``start`` to ``stop``: its class in ``CHANNELS`` flags."""
    code = np.minimum(np.frombuffer(text[start:stop].encode("utf-32-le"), np.uint32), 255)
    place = start + np.arange(len(code))
    inside = (place >= CONTEXT) & (place < len(text) - CONTEXT)
    folded = code | 32
    digit, letter = (code >= 48) & (code <= 57), (folded >= 97) & (folded <= 122)
    flags = [inside, digit, letter, letter & (folded > 102), ~digit & ~letter & (code > 32), (code == 58) | (code == 61), (code == 34) | (code == 39), code <= 32]
    return np.stack(flags, 1).astype(np.float64)


@dataclass
class SecretNetwork:
    """Convolution over characters, largest and mean response of each filter, one output."""

    filters: np.ndarray
    shift: np.ndarray
    output: np.ndarray
    bias: float
    temperature: float = 1.0
    threshold: float = 0.5

    def _responses(self, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        patches = np.lib.stride_tricks.sliding_window_view(flags, WIDTH, axis=0).reshape(len(flags) - WIDTH + 1, -1)
        return patches, np.maximum(patches @ self.filters + self.shift, 0)

    def logit(self, window: str) -> float:
        """The output for a whole window, read in slices, so that memory does not grow with its length."""
        places = len(window) - WIDTH + 1
        most, total = np.zeros(FILTERS), np.zeros(FILTERS)
        for start in range(0, places, SLICE):
            _, h = self._responses(_flags(window, start, min(start + SLICE, places) + WIDTH - 1))
            most, total = np.maximum(most, h.max(0)), total + h.sum(0)
        return float(np.concatenate([most, total / places]) @ self.output + self.bias)

    def probabilities(self, windows: list[str]) -> np.ndarray:
        logits = np.array([self.logit(window) for window in windows])
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def fit_secret_network(windows: list[str], secret: np.ndarray, epochs: int = 8, seed: int = 3) -> SecretNetwork:
    """Fit on four fifths of the labelled findings; the rest set the temperature and the threshold.

    The threshold is one half, or lower where it takes that to find
    ``LEAST_RECALL`` of the secrets set aside.  With fewer than two classes
    nothing passes.
    """
    rng = np.random.default_rng(seed)
    net = SecretNetwork(rng.normal(0, 0.2, (CHANNELS * WIDTH, FILTERS)), np.zeros(FILTERS), np.zeros(2 * FILTERS), 0.0)
    if len(np.unique(secret)) < 2:
        net.threshold = np.inf
        return net
    flags = [_flags(window) for window in windows]
    order = rng.permutation(len(flags))
    held, own = order[: len(flags) // 5], order[len(flags) // 5 :]
    rate = 0.05
    for _ in range(epochs):
        for i in rng.permutation(own):
            # Half of the time the context is hidden: a secret is one wherever it stands.
            seen = flags[i] * flags[i][:, :1] if rng.random() < 0.5 else flags[i]
            patches, h = net._responses(seen)
            top = h.argmax(0)
            pooled = np.concatenate([h.max(0), h.mean(0)])
            error = 1 / (1 + np.exp(-np.clip(pooled @ net.output + net.bias, -30, 30))) - secret[i]
            back = np.where(h > 0, error * net.output[FILTERS:] / len(h), 0.0)
            back[top, np.arange(FILTERS)] += np.where(h.max(0) > 0, error * net.output[:FILTERS], 0.0)
            net.output = net.output - rate * (error * pooled + 1e-4 * net.output)
            net.bias -= rate * error
            net.filters = net.filters - rate * (patches.T @ back)
            net.shift = net.shift - rate * back.sum(0)
        rate *= 0.7
    if len(held) == 0:
        return net
    logits = np.array([net.logit(windows[i]) for i in held])
    net.temperature = float(min(np.geomspace(0.25, 8, 41), key=lambda t: np.mean(np.logaddexp(0, logits / t) - secret[held] * logits / t)))
    positive = np.sort(net.probabilities([windows[i] for i in held if secret[i]]))
    if len(positive):
        net.threshold = float(min(0.5, positive[int((1 - LEAST_RECALL) * len(positive))]))
    return net


def labelled_findings(docs: DataFrame, max_findings: int = MAX_FINDINGS) -> tuple[list[str], np.ndarray]:
    """Candidates and whether a fixed pattern confirms them, about ``max_findings``, spread by a hash of their text."""

    @F.arrow_udf("array<struct<window: string, secret: boolean>>")
    def label(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            spans = [(a, b) for a, b in candidates(text or "") if b - a <= LONGEST_LEARNT]
            known = pattern_findings(text) if spans else []
            secret = touched(spans, known)
            rows.append([{"window": window(text, a, b), "secret": bool(yes)} for (a, b), yes in zip(spans, secret, strict=True)])
        return pa.array(rows, pa.list_(pa.struct([("window", pa.string()), ("secret", pa.bool_())])))

    found = docs.select(F.explode(label("text")).alias("f")).groupBy("f.window").agg(F.max("f.secret").alias("secret"))
    # Counted and drawn in two passes: the findings hold credentials and are never written anywhere.
    rows = spread_sample(found, "window", max_findings).orderBy("window").collect()
    return [r["window"] for r in rows], np.array([r["secret"] for r in rows], float)


def secret_findings(text: Column, network: SecretNetwork) -> Column:
    """All secrets of a whole text: an array of (kind, start, end), by start and then kind.

    ``start`` and ``end`` count characters, end exclusive.  Findings of the
    fixed patterns always stay; the network adds candidates, of kind
    ``model``, that none of them touches.  A null text has no secrets; texts
    and candidates of any length are read whole.
    """

    @F.arrow_udf(f"array<{FINDING}>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[dict(zip(("kind", "start", "end"), f, strict=True)) for f in _scan(x or "", network)] for x in texts.to_pylist()],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
        )

    return scan(text)


def _scan(text: str, network: SecretNetwork) -> Iterator[tuple[str, int, int]]:
    known = pattern_findings(text)
    spans = candidates(text)
    free = [span for span, yes in zip(spans, touched(spans, known), strict=True) if not yes]
    if free:
        likely = network.probabilities([window(text, a, b) for a, b in free]) >= network.threshold
        known = in_order(known + [("model", a, b) for (a, b), yes in zip(free, likely, strict=True) if yes])
    return iter(known)
