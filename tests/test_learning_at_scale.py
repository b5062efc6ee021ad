"""Tests that the learned models shuffle as few vectors as possible."""

import re

import numpy as np
import pytest

from pagesift import analyze, index_pages
from pagesift.learning.related import find_related_pages
from pagesift.learning.shards import split_into_shards
from tests import brute_force

TEXTS = [
    "stone bridge arch pier",
    "stone stone mill",
    "mill river river",
    "river bridge ferry",
    "orchard",
]
PER_POSTING_PRODUCT_PATTERN = r"weight#\d+ \* (cast\()?vector"


def pages(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "id long, content string")


def test_shard_training_avoids_per_posting_centroid_products(
    spark, tmp_path, stored_plans
):
    assert split_into_shards(
        analyze(pages(spark), "standard"), str(tmp_path), 2, 1
    ).dropna().count() == len(TEXTS)
    assert not re.search(PER_POSTING_PRODUCT_PATTERN, stored_plans())


def test_related_pages_compute_term_weights_without_window(either_spark, stored_plans):
    related = find_related_pages(index_pages(pages(either_spark))).collect()
    assert not re.search(r"windowspecdefinition\(id#\d+L, weight", stored_plans())
    _, vecs = brute_force.unit_vectors(dict(enumerate(map(str.split, TEXTS))))
    assert len(related) == 8
    assert np.allclose(
        [row.similarity for row in related],
        [vecs[row.id] @ vecs[row.related_id] for row in related],
    )
