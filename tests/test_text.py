"""Text stages and the lexicon tagger against a plain-Python brute-force version."""

import os

import regex
from revlens.sources.exports import Exports

WS = r"\p{White_Space}"
SENT = regex.compile(r"[^.!?\r\n]*(?:[.!?]+|\r\n|\r|\n|\Z)")


def py_sentences(doc):
    out = []
    for m in SENT.finditer(doc):
        piece = m.group(0)
        stripped = regex.sub(rf"^{WS}+|{WS}+$", "", piece)
        if stripped:
            lead = len(piece) - len(regex.sub(rf"^{WS}+", "", piece))
            b = m.start() + lead
            out.append((b, b + len(stripped) - 1, stripped))
    return out


def py_tokens(sentence, base):
    return [(base + m.start(), base + m.end() - 1, m.group(0))
            for m in regex.finditer(r"[\p{L}\p{Nd}'’\-]+|\P{White_Space}", sentence)]


def py_tag(tokens, lexicon):
    lower = [t.lower() for t in tokens]
    n = len(lower)
    kinds = {term: (kind, pol) for term, kind, pol in lexicon}
    maxw = max(len(t.split(" ")) for t in kinds)

    def term_at(i, length):
        return " ".join(lower[i:i + length])

    matches, i = [], 0
    while i < n:
        best = 0
        for length in range(min(maxw, n - i), 0, -1):
            k = kinds.get(term_at(i, length))
            if k and k[0] == "aspect":
                best = length
                break
        if best:
            matches.append((i, best))
            i += best
        else:
            i += 1
    opinions, neg_ends = [], set()
    for j in range(n):
        for length in range(1, min(maxw, n - j) + 1):
            k = kinds.get(term_at(j, length))
            if k and k[0] == "opinion":
                opinions.append((j, length, k[1]))
            if k and k[0] == "negator":
                neg_ends.add(j + length - 1)
    eff = [(j, length, -p if (j - 1 in neg_ends or j - 2 in neg_ends) else p)
           for j, length, p in opinions]
    tags = ["O"] * n
    chunks = []
    for s, length in matches:
        e = s + length - 1
        best = None
        for j, lo, p in eff:
            d = s - (j + lo - 1) if j + lo - 1 < s else j - e
            key = (-d, j)
            if best is None or key > best[0]:
                best = (key, p)
        if best is None:
            continue
        pol = "POS" if best[1] > 0 else "NEG"
        tags[s] = "B-" + pol
        for k in range(s + 1, e + 1):
            tags[k] = "I-" + pol
        chunks.append((s, e, pol))
    return tags, chunks


def brute_force(reviews, lexicon):
    tags, chunks = {}, []
    seen = set()
    for rid, bid, doc in reviews:
        if rid in seen or not doc:
            continue
        seen.add(rid)
        for si, (b, _, sentence) in enumerate(py_sentences(doc)):
            toks = py_tokens(sentence, b)
            t, ch = py_tag([x[2] for x in toks], lexicon)
            for ti, tag in enumerate(t):
                tags[(rid, si, ti)] = (toks[ti][2], tag)
            for s, e, pol in ch:
                chunks.append((bid, doc[toks[s][0]:toks[e][1] + 1], pol))
    return tags, chunks


# Review texts made up for the test: odd spacing, emoji, curly quotes, negators, line breaks.
MADE_UP = [
    ("r1", "b1", "The wait staff was not great!!  The food?? Never bad.\r\nCrème brûlée was superb 🙂"),
    ("r2", "b1", "  \n\n"),
    ("r3", "b2", "“Service” was rude, but the SERVICE was great… and the wine list no longer good."),
    ("r4", "b2", None),
    ("r1", "b1", "The wait staff was not great!!  The food?? Never bad.\r\nCrème brûlée was superb 🙂"),
    ("r5", "b3", "pad thai pad thai was tasty; the noodles hardly cold"),
]


def test_environment_names_data_folder():
    assert os.environ["TEST_DATA_DIR"]


def test_aspect_trend_matches_brute_force(spark, small):
    from collections import defaultdict

    from revlens.plans import jobs, prepare
    ex = Exports(spark, small)
    lex = [(r.term, r.kind, r.polarity) for r in ex.lexicon.collect()]
    rest = {r.business_id for r in prepare.restaurants(ex.business).collect()}
    raw = [r for r in ex.reviews.collect() if r.business_id in rest]
    month = {}
    for r in raw:
        d = r.date or ""
        ok = regex.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", d)
        month[r.review_id] = (int(d[:4]), int(d[5:7])) if ok else None
    seen, counts = set(), defaultdict(lambda: [0, 0])
    for r in raw:
        if r.review_id in seen or not r.text or month[r.review_id] is None:
            seen.add(r.review_id)
            continue
        seen.add(r.review_id)
        _, chunks = brute_force([(r.review_id, r.business_id, r.text)], lex)
        for _, text_, pol in chunks:
            c = counts[(*month[r.review_id], text_.lower())]
            c[0] += 1
            c[1] += pol == "POS"
    want = sorted((y, m, a, n, round(p / n, 9)) for (y, m, a), (n, p) in counts.items())
    got = sorted((r.year, r.month, r.aspect, r.mentions, round(r.positive_share, 9))
                 for r in jobs.aspect_trend_by_month_job(spark, small).collect())
    assert got == want
