"""Search-text matching against a plain model of LIKE with backslash escapes."""

import random
import re

from ordermill.functions.exprs import like_contains_pattern

ALPHABET = "aAbБб%_\\ "


def model_contains(text: str, q: str) -> bool:
    """Does `text` contain a match of `q`, case-insensitively? '%' is any run, '_'
    any one character, a backslash makes the next character literal (a trailing
    backslash is itself literal)."""
    out, i = [], 0
    while i < len(q):
        ch = q[i]
        if ch == "\\":
            out.append(re.escape(q[i + 1]) if i + 1 < len(q) else re.escape("\\"))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.search("".join(out), text, re.IGNORECASE | re.DOTALL) is not None


def test_like_pattern_matches_model(spark):
    rnd = random.Random(11)

    def word(lo, hi):
        return "".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(lo, hi)))

    cases = [(word(0, 8), word(1, 5)) for _ in range(500)]
    rows = [(i, text, like_contains_pattern(q)) for i, (text, q) in enumerate(cases)]
    df = spark.createDataFrame(rows, "i int, text string, pattern string")
    got = {r.i: r.hit for r in df.selectExpr("i", "text ILIKE pattern AS hit").collect()}
    for i, (text, q) in enumerate(cases):
        assert got[i] == model_contains(text, q), (text, q)
