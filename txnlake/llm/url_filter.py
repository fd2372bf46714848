"""Allows or blocks URLs by glob rules, all of which are matched at once.

Every character of every rule is one bit of a Shift-And automaton, packed into 64-bit words. Reading
a byte shifts the active bits left by one and masks them with the states that accept the byte. A `*`
is a state with a self-loop. The cost is the URL's length times the number of words.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from txnlake.llm import arrays
from txnlake.llm.tasks import add_columns

VERDICTS = ("block", "allow")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# The automaton reads ".<host>#<path>". Neither part can contain the separator.
_SEPARATOR = "#"
_BYTE_VALUES = np.arange(256)
_IS_UTF8_CONTINUATION = (_BYTE_VALUES & 0xC0) == 0x80
_WORDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a pattern like `example.org/news/`: a host and a path prefix.

    It matches the host and its subdomains. In either part, `*` matches any number of characters and
    `?` exactly one. A pattern without a path matches every path, including the empty one.
    """

    verdict: str
    pattern: str

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the pattern of the matched `rule`, and the `verdict` for each `url`.

    The host follows the first `://` and is ASCII-lowercased; the path ends before `?` or `#`.
    Both are empty for a null URL or one without `://`. The longest matching pattern takes precedence,
    and block rules win ties. If none matches, `rule` is null and the verdict is `default`.
    """
    if default not in VERDICTS:
        raise ValueError(f"a verdict is 'allow' or 'block', not {default!r}")
    automaton = pages.sparkSession.sparkContext.broadcast(_RuleAutomaton(rules))
    url = coalesce(col("url"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    classified = add_columns(
        pages.withColumns(
            {"host": host, "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
        ),
        lambda urls: automaton.value.judge(urls),
        "rule string, verdict string",
        concat(lit("."), "host", lit(_SEPARATOR), "path"),
    )
    return classified.withColumn("verdict", coalesce("verdict", lit(default)))


class _RuleAutomaton:
    """Shift-And bitmasks for all rules, in precedence order. Uses 64 bytes per pattern character."""

    def __init__(self, rules: Sequence[UrlRule]):
        rules = sorted(
            rules, key=lambda r: (-len(r.pattern), VERDICTS.index(r.verdict), r.pattern)
        )
        self._patterns = pa.array(
            [rule.pattern for rule in rules] + [None], pa.string()
        )
        self._verdicts = pa.array(
            [rule.verdict for rule in rules] + [None], pa.string()
        )
        offsets = arrays.lengths_to_offsets(
            [len(_compile_states(rule.pattern)) for rule in rules]
        )
        self._last_states = offsets[1:] - 1
        num_words = offsets[-1] // 64 + 1

        self._enters, self._stays = np.zeros((2, 256, num_words), np.uint64)
        self._first, self._last = np.zeros((2, num_words), np.uint64)
        for rule, start_state, accept_state in zip(
            rules, offsets.tolist(), self._last_states
        ):
            for state, (entry_mask, loop_mask) in enumerate(
                _compile_states(rule.pattern), start_state
            ):
                word = state // 64
                bit = np.uint64(1 << state % 64)
                self._enters[entry_mask, word] |= bit
                self._stays[loop_mask, word] |= bit
                self._first[word] |= bit * (state == start_state)
                self._last[word] |= bit * (state == accept_state)

    def judge(self, urls: pa.Array) -> list:
        batch_size = max(1, _WORDS_PER_BATCH // len(self._first))
        batches = (
            urls[start : start + batch_size]
            for start in range(0, len(urls), batch_size)
        )
        rule_idx = np.concatenate(
            [self._winners(self._run(batch)) for batch in batches]
        )
        return [self._patterns.take(rule_idx), self._verdicts.take(rule_idx)]

    def _run(self, urls: pa.Array) -> np.ndarray:
        """Return the accept states that each URL reaches. Each step is vectorized across URLs."""
        data, offsets = arrays.flatten_bytes(urls)
        row_idx = np.arange(len(urls))
        positions = offsets[:-1]
        active = np.tile(self._first, (len(urls), 1))
        accepted = np.zeros_like(active)
        while len(row_idx):
            shifted = active << np.uint64(1)
            shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
            active = (shifted & self._enters[data[positions]]) | (
                active & self._stays[data[positions]]
            )
            positions = positions + 1
            is_pending = (positions < offsets[row_idx + 1]) & (
                active & ~self._last
            ).any(axis=1)
            if not is_pending.all():
                accepted[row_idx[~is_pending]] = active[~is_pending] & self._last
                row_idx = row_idx[is_pending]
                positions = positions[is_pending]
                active = active[is_pending]
        return accepted

    def _winners(self, accepted: np.ndarray) -> np.ndarray:
        """Return the rule index of each row's lowest set bit, or the rule count if none is set."""
        word = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word]
        state = word * 64 + np.bitwise_count(~bits & (bits - np.uint64(1)))
        return np.where(
            bits, np.searchsorted(self._last_states, state), len(self._last_states)
        )


def _compile_states(pattern: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compile a pattern into states, each with byte masks for its entry transition and self-loop."""
    host, slash, path = pattern.partition("/")
    no_bytes = _BYTE_VALUES < 0
    all_bytes = _BYTE_VALUES >= 0
    host_bytes = _BYTE_VALUES != ord(_SEPARATOR)
    host = host.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    # The start state skips subdomains. It has no entry transition, so bits can't carry between rules.
    states = [(no_bytes, host_bytes)]
    for part, wildcard_mask in (
        (f".{host}{_SEPARATOR}", host_bytes),
        (slash + path, all_bytes),
    ):
        for byte in part.encode():
            if byte == ord("*"):
                states[-1] = states[-1][0], wildcard_mask
            elif byte == ord("?"):
                states.append(
                    (wildcard_mask & ~_IS_UTF8_CONTINUATION, _IS_UTF8_CONTINUATION)
                )
            else:
                states.append((_BYTE_VALUES == byte, no_bytes))
    states[-1] = states[-1][0], all_bytes
    return states
