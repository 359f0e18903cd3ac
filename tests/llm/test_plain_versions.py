"""Personal data by form and mixing targets against plain versions of their rules."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest

from pricewake.llm import mixing, personal

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, found: str) -> bool:
    digits = [int(d) for d in found if d in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_forms_equal_plain_regular_expressions():
    # Made-up strings of the characters that matter, with some numbers that pass their checks.
    rng = random.Random(8)
    parts = ["@", ".", "-", " ", "+", "(", ")", "a", "é", "٣", "x@y.z", "4111 1111 1111 1111", "1.2.3.4", "255.", "+1 (212) 555-0100", "\n"]
    seen = set()
    for _ in range(20_000):
        text = "".join(rng.choice(parts) if rng.random() < 0.6 else str(rng.randrange(300)) for _ in range(rng.randrange(14)))
        plain = {(m.start(), m.end(), kind) for kind, form in FORMS.items() for m in re.finditer(form, text) if holds(kind, m[0])}
        assert set(personal.base_spans(text)) == plain, repr(text)
        seen |= {kind for _, _, kind in plain}
    assert seen == set(FORMS)


def test_targets_equal_pouring_step_by_step(spark):
    rng = random.Random(9)
    sizes = {"b": 900, "a": 40, "Z": 300, "é": 15, "c": 2500, None: 60}
    rows = []
    for source, left in sizes.items():
        while left:
            n = min(left, rng.randint(1, 30))
            rows.append((len(rows), "w " * n, source))
            left -= n
    got = {r["source_size"]: r["target"] for r in mixing.mix_sizes(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    order = [*sorted(s for s in sizes if s is not None), None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    # Share what is left by weight, fix whoever would be above its cap, and share again.
    target, left = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in target]
        level = left / sum(weight[s] for s in open_)
        above = [s for s in open_ if weight[s] * level > 2 * sizes[s]]
        if not above:
            break
        target |= {s: Fraction(2 * sizes[s]) for s in above}
        left -= sum(target[s] for s in above)
    target |= {s: weight[s] * level for s in open_}
    assert got == pytest.approx({sizes[s]: float(target[s]) for s in order})
