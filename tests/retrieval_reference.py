"""A plain-Python, one-question-at-a-time version of the retrieval job, used
as the brute-force check of the Spark version."""

from __future__ import annotations

import hashlib
import math
import re


def pieces_of(text: str, sep: str = "\n\n") -> list[str]:
    out = []
    for p in text.split(sep):
        p = re.sub(r"^[ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+$", "", p)
        if p:
            out.append(p)
    return out


def tokens(s: str) -> list[str]:
    return [t for t in re.split(r"[ \t\n\r\x0b\x0c]+", s) if t]


def chunk(text: str, size: int = 512, overlap: int = 100, sep: str = "\n\n") -> list[tuple[str, int]]:
    ps = pieces_of(text, sep)
    counts = [len(tokens(p)) for p in ps]
    if not ps:
        return []

    def total(a, b):
        return sum(counts[a:b + 1])

    out = []
    s = 0
    while True:
        e = s
        while e + 1 < len(ps) and total(s, e + 1) <= size:
            e += 1
        out.append((sep.join(ps[s:e + 1]), total(s, e)))
        if e == len(ps) - 1:
            return out
        nxt = e + 1
        for t in range(s + 1, e + 1):
            if total(t, e) <= overlap and total(t, e + 1) <= size:
                nxt = t
                break
        s = nxt


def embed(text: str, dims: int = 64):
    counts = [0] * dims
    toks = tokens(text.lower())
    if not toks:
        return None
    for t in toks:
        counts[int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16) % dims] += 1
    norm = math.sqrt(sum(c * c for c in counts))
    import numpy as np

    return [float(np.float32(c / norm)) for c in counts]


def cosine(a, b) -> float:
    dot = 0.0
    na = 0.0
    nb = 0.0
    for x, y in zip(a, b):
        dot += x * y
    for x in a:
        na += x * x
    for y in b:
        nb += y * y
    return dot / (math.sqrt(na) * math.sqrt(nb))


def topk(qv, vectors: dict, k: int):
    scored = sorted(((-round(cosine(qv, v), 6), cid) for cid, v in vectors.items()))
    return [(cid, -s) for s, cid in scored[:k]]


def mmr(qv, cands, vectors, k=5, lam=0.5):
    picked = [0]
    while len(picked) < min(k, len(cands)):
        best, best_val = None, None
        for i, (cid, _) in enumerate(cands):
            if i in picked:
                continue
            val = lam * cosine(qv, vectors[cid]) - (1 - lam) * max(cosine(vectors[cid], vectors[cands[p][0]]) for p in picked)
            if best_val is None or val > best_val:
                best, best_val = i, val
        picked.append(best)
    return [cands[i] for i in picked]


def bm25_stats(chunks: dict):
    docs = {cid: tokens(text) for cid, text in chunks.items()}
    n = len(docs)
    avg = sum(len(t) for t in docs.values()) / n
    df = {}
    for toks in docs.values():
        for t in set(toks):
            df[t] = df.get(t, 0) + 1
    raw = {t: math.log((n - d + 0.5) / (d + 0.5)) for t, d in df.items()}
    mean = sum(raw.values()) / len(raw)
    idf = {t: (0.25 * mean if v < 0 else v) for t, v in raw.items()}
    return docs, avg, df, idf


def bm25(question: str, docs, avg, idf, k=5, k1=1.5, b=0.75):
    scores = {}
    for tok in tokens(question):
        if tok not in idf:
            continue
        for cid, toks in docs.items():
            tf = toks.count(tok)
            if tf:
                scores[cid] = scores.get(cid, 0.0) + idf[tok] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(toks) / avg))
    ranked = sorted(((-round(s, 6), cid) for cid, s in scores.items()))
    return [(cid, -s) for s, cid in ranked[:k]]


def hybrid(vec_hits, kw_hits, vectors, threshold=0.95):
    merged = []
    for i in range(max(len(vec_hits), len(kw_hits))):
        if i < len(vec_hits):
            merged.append((vec_hits[i], "vector"))
        if i < len(kw_hits):
            merged.append((kw_hits[i], "keyword"))
    kept = []
    for i, (cid, src) in enumerate(merged):
        if any(cosine(vectors[merged[j][0]], vectors[cid]) > threshold for j in range(i)):
            continue
        kept.append((cid, src, i + 1))
    n = len(kept)
    order = sorted(range(1, n + 1), key=lambda p: -(n - p) if (n - p) % 2 == 0 else (n - p))
    return [kept[p - 1] for p in order]
