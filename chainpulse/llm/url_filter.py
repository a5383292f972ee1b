"""URL rules as one bit-parallel automaton.

All glob rules are laid side by side in one row of bits, 64 to a word. A bit stands for a
position in a rule, and is set while the characters read so far fit the rule up to there.
Reading a character moves all bits on by one, keeps those whose next character it is, and
leaves those that stand at a ``*``. All rules are so followed at once, and all URLs of a
batch side by side, at a few word operations for each character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def canonical(host: str, path: str) -> str:
    """A dot before the host, so that each of its names starts after one, and a mark that no path has before the path."""
    return f".{host}\0{path}".replace("\0", "\1").replace("\1", "\0", 1) if "\0" not in host else ""


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path. ``name`` is host and path."""

    verdict: str
    name: str

    def globs(self) -> list[str]:
        """What the rule fits, as ``canonical`` writes a URL."""
        host, slash, path = self.name.partition("/")
        return [f"*{canonical(host, slash + path)}*"]


class GlobAutomaton:
    """Follows many patterns of literal characters and ``*`` over many texts at once."""

    def __init__(self, globs: list[str]):
        characters, loops, starts, self.ends = [], [], [], []
        for glob in globs:
            literals = [c for c in glob if c != "*"]
            starts.append(len(characters))
            characters += ["", *literals]  # a rule's first bit: nothing read yet
            after = 0
            for c in glob:
                if c == "*":
                    loops.append(starts[-1] + after)
                else:
                    after += 1
            self.ends.append(starts[-1] + after)
        self.words = len(characters) // 64 + 1
        self.start, self.loop = self._mask(starts), self._mask(set(loops))
        known = sorted(set(characters) - {""})
        self.code = {c: i + 1 for i, c in enumerate(known)}  # 0: a character that no rule has
        self.fits = np.array([self._mask([])] + [self._mask([i for i, x in enumerate(characters) if x == c]) for c in known])

    def _mask(self, bits) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << bit % 64)
        return mask

    def match(self, texts: list[str]) -> np.ndarray:
        """A row for each text, with a truth value for each pattern."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order])
        state = np.tile(self.start, (len(texts), 1))
        codes = np.zeros(lengths.sum() if len(texts) else 0, np.uint16)
        offsets = np.concatenate([[0], np.cumsum(lengths)])[:-1].astype(np.int64)
        codes[:] = [self.code.get(c, 0) for i in order for c in texts[i]]
        active = len(texts)
        for at in range(int(lengths[0]) if len(texts) else 0):
            while lengths[active - 1] <= at:  # the texts are sorted: shorter ones are done
                active -= 1
            now = state[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (moved & self.fits[codes[offsets[:active] + at]]) | (now & self.loop)
        ends = np.array(self.ends, np.int64)
        out = np.empty((len(texts), len(ends)), bool)
        out[order] = state[:, ends // 64] >> (ends % 64).astype(np.uint64) & np.uint64(1)
        return out


_ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_ASCII_LOWER), slash + path


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    Of the rules that fit, the longest wins, and of equally long ones the first. Where none
    fits, ``rule`` is null and the verdict ``otherwise``. A null URL, or one without a host,
    fits no rule. Each of repeated rows is judged, and other columns are ignored. The table is
    read once and nothing is shuffled.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.name))
    globs = [(rule, glob) for rule in ranked for glob in rule.globs()]
    kind = pa.struct([(name, pa.string()) for name in ("host", "path", "rule", "verdict")])

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = GlobAutomaton([glob for _, glob in globs])
        for urls in batches:
            parts = [host_and_path(url) for url in urls.to_pylist()]
            fits = automaton.match([canonical(*part) for part in parts])
            out = []
            for (host, path), row in zip(parts, fits):
                rule = globs[int(row.argmax())][0] if row.any() else Rule(otherwise, None)
                out.append((host, path, rule.name, rule.verdict))
            yield pa.array(out, kind)

    judge.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    of = F.arrow_udf(judge, returnType="host string, path string, rule string, verdict string")
    return pages.select(F.col(id_col), of(url_col).alias("of")).select(id_col, "of.*")
