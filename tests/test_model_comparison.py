"""Choosing the number of topics, the offline rebuild, and how much the Morton
windows find."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from topiclens.operators import  terms
from topiclens.plans import corpus_jobs

POINTS = "id long, vec array<long>, fresh boolean"


def test_encoded_terms_equal_a_lookup(spark, odd_tables):
    docs = corpus_jobs.corpus_tokens(spark, odd_tables)
    ids = {r.term: r.term_id for r in corpus_jobs.vocabulary(spark, odd_tables, 50).collect()}
    want = Counter((r.doc_id, tuple(ids[t] for t in r.tokens if t in ids)) for r in docs.collect())
    found = terms.encode_terms(docs, corpus_jobs.vocabulary(spark, odd_tables, 50)).collect()
    assert Counter((r.doc_id, tuple(r.term_ids)) for r in found) == want
