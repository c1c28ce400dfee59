"""The corpus jobs over whole tables, against plain Python over the same rows."""

from __future__ import annotations

import math
import re
from binascii import crc32
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from immoflow.llm import jobs
from immoflow.sources.tables import table_path
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def texts(folder):
    """(doc_id, text, source, lang) of every document, NULL texts as empty."""
    table = pd.read_parquet(table_path(folder, "documents"))
    return [(int(i), t or "", s, lang) for i, t, s, lang in zip(
        table["doc_id"], table["text"].where(table["text"].notna(), None),
        table["source"].where(table["source"].notna(), None),
        table["lang"].where(table["lang"].notna(), None), strict=True)]


def fold(doc_id: int, folds: int) -> int:
    return crc32(str(doc_id).encode()) % folds


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def level_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Shares by weight; whoever exceeds the most keeps that, and the rest share again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, still_open = {}, float(sum(sizes.values())), set(order)
    while still_open:
        level = left / sum(weight[s] for s in still_open)
        full = {s for s in still_open if level * weight[s] > most * sizes[s]}
        for s in full or still_open:
            targets[s] = most * sizes[s] if full else level * weight[s]
        left -= sum(targets[s] for s in full)
        still_open = still_open - full if full else set()
    return targets


def test_source_mix(spark, folder, texts):
    found = jobs.source_mix(spark, folder).collect()
    sizes, taken = Counter(), Counter()
    for _, text, source, _ in texts:
        sizes[source] += len(WORD.findall(text))
    targets = level_targets(sizes)
    by_id = {i: (len(WORD.findall(t)), s) for i, t, s, _ in texts}
    assert len(found) == len(texts)
    for row in found:
        size, source = by_id[row.doc_id]
        assert (row.size, row.source_size) == (size, sizes[source]) and 0 <= row.taken <= 3 * size
        assert row.target == pytest.approx(targets[source])
        taken[source] += row.taken
    for source, target in targets.items():
        largest = max(size for size, s in by_id.values() if s == source)
        assert abs(taken[source] - target) <= largest


def test_exact_duplicate_groups(spark, folder, texts):
    groups = defaultdict(list)
    for doc_id, text, _, _ in texts:
        groups[text].append(doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), digest(t)) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in jobs.exact_duplicate_groups(spark, folder).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()} == expected


def plain_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, kind number, written span) of each known form."""
    assign = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
                        r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[1]) >= 6]
    for number, (kind, pattern, least) in enumerate((("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)), 1):
        found += [(m.start(), number, f"{kind}:{m.start()}:{m.end()}")
                  for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return sorted(found)


def test_secret_spans(spark, folder, texts):
    found = {r.doc_id: r for r in jobs.secret_spans(spark, folder).collect()}
    for doc_id, text, _, _ in texts:
        row, known = found[doc_id], plain_secrets(text)
        kinds = Counter(kind for _, kind, _ in known)
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds[0], kinds[1], kinds[2])
        spans = [span for _, _, span in known]
        assert row.base_sha256 == digest(",".join(spans)) and set(spans) <= set(row.spans.split(","))


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_personal_data(text: str) -> list[str]:
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append(f"email:{m.start()}:{m.end()}")
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append(f"ip:{m.start()}:{m.end()}")
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(f"card:{m.start()}:{m.end()}")
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(f"phone:{m.start()}:{m.end()}")
    return found


def test_personal_data_spans(spark, folder, texts):
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    for doc_id, text, _, _ in texts:
        row, known = found[doc_id], plain_personal_data(text)
        kinds = Counter(span.split(":")[0] for span in known)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))
        assert row.base_sha256 == digest(",".join(known)) and set(known) <= set(row.spans.split(","))


def test_nearest_vectors(spark, folder):
    table = pd.read_parquet(table_path(folder, "embeddings"))
    rows = [(int(i), [math.floor(256 * float(x)) for x in v]) for i, v in zip(table["vec_id"], table["embedding"], strict=True)
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.int64)
    expected = set()
    for query, vector in rows:
        if query % 50 == 0:
            best = sorted((-int(s), int(i)) for i, s in zip(ids, vectors @ np.array(vector), strict=True) if i != query)[:5]
            expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    found = jobs.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_document_languages(spark, folder, texts):
    found = {r.doc_id: r for r in jobs.document_languages(spark, folder).collect()}
    right = []
    for doc_id, text, _, lang in texts:
        row = found[doc_id]
        assert row.held_out == (fold(doc_id, 5) == 0) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text)))
        if row.held_out and lang and row.lang_pred != "und":
            right.append(row.lang_pred == lang)
    assert sum(right) >= 0.9 * len(right)


def test_toxicity_scores(spark, folder, texts):
    found = {r.doc_id: r for r in jobs.toxicity_scores(spark, folder).collect()}
    assert len(found) == len(texts)
    for doc_id, row in found.items():
        assert row.held_out == (fold(doc_id, 3) == 1)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.7)
    labels = pd.read_parquet(table_path(folder, "labels")).dropna(subset=["toxic"])
    clean = [found[i].predicted for i, t in zip(labels["doc_id"], labels["toxic"], strict=True)
             if i in found and found[i].held_out and t == 0]
    assert sum(clean) <= 0.05 * len(clean)
