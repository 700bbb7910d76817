"""Brute-force reference implementations of hybrid search and the RAG coding baseline."""

import math
import re
from collections import Counter

import duckdb
import pyarrow as pa

from casewright.clinical.sql import REQUESTED_CASES, STRICT_COHORT
from tests.brute_force.basics import get_distinct_calls, group_rows_by, reduced, strip


def count_terms(text):
    return Counter(word.lower() for word in re.findall(r"[^\W_]+", text or ""))


def cosine_similarity(left, right):
    def is_valid(vector):
        return (
            vector
            and len(vector) == 32
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )

    return (
        math.sumprod(left, right) / math.hypot(*left) / math.hypot(*right)
        if is_valid(left) and is_valid(right)
        else None
    )


def top_k_keys(scores, k=8):
    return sorted(
        (key for key in scores if scores[key] is not None),
        key=lambda key: (-round(scores[key], 9), key),
    )[:k]


class BruteForceIndex:
    def __init__(self, chunks):
        self.chunks = {chunk["chunk_id"]: chunk for chunk in chunks}
        self.words = {chunk["chunk_id"]: count_terms(chunk["text"]) for chunk in chunks}
        self.holders = Counter(word for words in self.words.values() for word in words)
        self.mean_length = sum(words.total() for words in self.words.values()) / max(
            len(chunks), 1
        )

    def bm25(self, query_terms, words):
        score = 0
        for word in query_terms.keys() & words.keys():
            idf = math.log(
                1
                + (len(self.chunks) - self.holders[word] + 0.5)
                / (self.holders[word] + 0.5)
            )
            score += (
                idf
                * 2.2
                * words[word]
                / (words[word] + 1.2 * (0.25 + 0.75 * words.total() / self.mean_length))
            )
        return score or None

    def hybrid(self, text, vector):
        query_terms = count_terms(text)
        rrf_scores = Counter()
        bm25_scores = {
            key: self.bm25(query_terms, words) for key, words in self.words.items()
        }
        vector_scores = {
            key: cosine_similarity(vector, chunk["content_vector"])
            for key, chunk in self.chunks.items()
        }
        for scores in (bm25_scores, vector_scores):
            rrf_scores.update(
                {key: 1 / (60 + rank) for rank, key in enumerate(top_k_keys(scores), 1)}
            )
        return [self.chunks[key] for key in top_k_keys(rrf_scores)]


def score_predicted_codes(predicted, labels):
    expected = list(filter(None, map(reduced, labels)))
    true_positives = len(set(predicted) & set(expected))
    return {
        "precision": true_positives / max(len(set(predicted)), 1),
        "recall": true_positives / max(len(set(expected)), 1),
        "primary_correct": bool(predicted) and predicted[:1] == expected[:1],
    }


def coding_rag_run(tables):
    with duckdb.connect() as connection:
        for name in (
            "patients",
            "admissions",
            "diagnoses",
            "discharge_notes",
            "source_files",
            "service_calls",
        ):
            connection.register(name, pa.Table.from_pylist(tables[name]))
        found_sql = (
            f"select call_id, hadm_id from ({REQUESTED_CASES}) where status = 'found'"
        )
        cases = (
            connection.sql(f"from ({found_sql}) join ({STRICT_COHORT}) using (hadm_id)")
            .to_arrow_table()
            .to_pylist()
        )
    calls = {call["call_id"]: call for call in get_distinct_calls(tables, "code_case")}
    indexes = {
        name: BruteForceIndex(chunks)
        for name, chunks in group_rows_by(tables["search_chunks"], "index_name").items()
    }
    for case in cases:
        call, has_text = calls[case["call_id"]], bool(case["input_text"].strip())
        hits = (
            indexes.get(call["index_name"], BruteForceIndex([])).hybrid(
                case["input_text"], call["query_vector"]
            )
            * has_text
        )
        codes = list(
            dict.fromkeys(filter(None, (reduced(hit["code"]) for hit in hits)))
        )
        case.update(
            status="ok" if has_text else "error",
            chunk_ids=[hit["chunk_id"] for hit in hits],
            predicted_codes=codes,
        )
        case.update(score_predicted_codes(codes, case["output_icd_codes"]))
    return cases


def assert_valid_approximate_hits(rows, exact_hits, tables):
    """Assert that hits reach 90% recall, have exact scores and consecutive ranks, and satisfy all filters."""
    exact_keys = {(hit["call_id"], hit["chunk_id"]) for hit in exact_hits}
    assert len(
        exact_keys & {(row["call_id"], row["chunk_id"]) for row in rows}
    ) >= 0.9 * len(exact_keys)
    calls = {call["call_id"]: call for call in get_distinct_calls(tables, "search")}
    chunks = {chunk["chunk_id"]: chunk for chunk in tables["search_chunks"]}
    for call_id, hits in group_rows_by(rows, "call_id").items():
        call = calls[call_id]
        hits.sort(key=lambda hit: (-round(hit["score"], 9), hit["chunk_id"]))
        assert [hit["rank"] for hit in hits] == list(
            range(1, len({hit["chunk_id"] for hit in hits}) + 1)
        )
        assert len(hits) <= min(
            max(8 if call["max_rows"] is None else call["max_rows"], 1), 8
        )
        for hit in hits:
            chunk = chunks[hit["chunk_id"]]
            assert chunk["index_name"] == call["index_name"]
            assert call["source_year"] in (None, chunk["source_year"])
            assert strip(call["source_type"]).lower() in ("", chunk["source_type"])
            assert math.isclose(
                hit["score"],
                cosine_similarity(call["query_vector"], chunk["content_vector"]),
                abs_tol=1e-9,
            )
