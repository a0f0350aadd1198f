"""Lexicon scoring against hand-computed cases and a plain-Python restatement of the rule."""

import math
import re

import pytest
from hypothesis import given, settings, strategies as st

from reelscope.functions.text import tokenize
from reelscope.operators import sentiment

# A small lexicon and texts made up for the test.
LEXICON = [("good", 2.0, "word"), ("bad", -2.0, "word"), ("great", 2.9, "word"), ("최고", 2.7, "word"),
           ("very", 0.293, "booster"), ("좀", -0.293, "dampener"), ("not", None, "negation"),
           ("안", None, "negation"), ("보통", 0.1, "word")]

GOLDEN = [
    ("good", 0.4588, "긍정적"), ("bad", -0.4588, "부정적"), ("good good", 0.7184, "긍정적"),
    ("not good", -0.357, "부정적"), ("very good", 0.5095, "긍정적"), ("good!!", 0.555, "긍정적"),
    ("GOOD film", 0.5766, "긍정적"), ("good but bad", -0.4588, "부정적"), ("정말 재미있다", 0.0, "중립적"),
    ("!!!", 0.0, "중립적"), (None, 0.0, "중립적"),
]

TOKEN_RE = re.compile(r"[가-힣]+|[ㄱ-ㅣ]+|[A-Za-zÀ-ÖØ-öø-ɏ]+(?:'[A-Za-z]+)?|[0-9]+|[^\s가-힣ㄱ-ㅣA-Za-zÀ-ÖØ-öø-ɏ0-9]+")


def py_tokens(text):
    return TOKEN_RE.findall(text)


def py_compound(text, lexicon):
    """The scoring rule written out in plain Python, token by token."""
    text = text or ""
    lex = {t: (v, r) for t, v, r in lexicon}
    toks = py_tokens(text)
    low = [t.lower() for t in toks]
    has_lower = any(c.islower() for c in text)
    first_but = low.index("but") if "but" in low else -1
    total, matched = 0.0, 0
    for i, t in enumerate(toks):
        entry = lex.get(low[i])
        if not entry or entry[1] != "word":
            continue
        matched += 1
        base = entry[0]
        sign = (base > 0) - (base < 0)
        v = base
        if re.match(r"[A-Za-zÀ-ÖØ-öø-ɏ]", t) and t.upper() == t and t.lower() != t and has_lower:
            v += sign * 0.733
        for k, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - k >= 0:
                p = lex.get(low[i - k])
                if p and p[1] in ("booster", "dampener"):
                    v += p[0] * sign * scale
        if any(i - k >= 0 and lex.get(low[i - k], (0, ""))[1] == "negation" for k in (1, 2, 3)):
            v *= -0.74
        if first_but >= 0 and i < first_but:
            v *= 0.5
        elif first_but >= 0 and i > first_but:
            v *= 1.5
        total += v
    if not matched:
        return 0.0
    if total != 0:
        total += math.copysign(0.292 * min(text.count("!"), 4), total)
    x = total / math.sqrt(total * total + 15)
    return math.floor(abs(x) * 10000 + 0.5) / 10000 * (1 if x >= 0 else -1)


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double, role string")


def _score(spark, lexicon, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    return {r.id: (r.compound, r.sentiment) for r in sentiment.score_texts(df, "text", lexicon).collect()}


def test_golden_scores(spark, lexicon):
    got = _score(spark, lexicon, [t for t, _, _ in GOLDEN])
    for i, (_, compound, label) in enumerate(GOLDEN):
        assert got[i] == (pytest.approx(compound, abs=1e-9), label)


def test_tokens(spark):
    df = spark.createDataFrame([("정말good영화ㅋㅋ 10점!! :) isn't été",)], "t string")
    assert df.select(tokenize(df.t).alias("x")).first().x == ["정말", "good", "영화", "ㅋㅋ", "10", "점", "!!", ":)",
                                                             "isn't", "été"]


WORDS = ["good", "GOOD", "Good", "bad", "BAD", "great", "very", "VERY", "not", "but", "BUT", "최고", "좀", "안",
         "보통", "영화", "!", "!!", "film", "10", "ㅋㅋ", "isn't"]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=12), min_size=60, max_size=60),
       st.lists(st.sampled_from([" ", "", "　", "\n"]), min_size=60, max_size=60))
def test_matches_plain_python(spark, lexicon, token_lists, seps):
    texts = [(sep or " ").join(words) for words, sep in zip(token_lists, seps)]
    got = _score(spark, lexicon, texts)
    for i, t in enumerate(texts):
        assert got[i][0] == pytest.approx(py_compound(t, LEXICON), abs=1e-9), t


def test_large_lexicon_scores_alike(spark, lexicon):
    texts = ["so good !", "not bad", "filler77777 good"]
    many = spark.range(100_000).selectExpr("concat('filler', id) token", "0.0D valence", "'other' role")
    assert _score(spark, lexicon.union(many.select(lexicon.columns)), texts) == _score(spark, lexicon, texts)


def test_joined_lexicon_scores_alike(spark, lexicon, monkeypatch):
    # Repeated, empty and missing texts included.
    texts = [t for t, _, _ in GOLDEN] * 2 + [None, "", " ", "리뷰 내용 없음", None]
    looked_up = _score(spark, lexicon, texts)
    monkeypatch.setattr(sentiment, "LOOKUP_ENTRIES", 3)
    assert _score(spark, lexicon, texts) == looked_up
