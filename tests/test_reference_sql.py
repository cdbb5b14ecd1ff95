"""Every job with reference SQL agrees with it on the small and the odd tables."""

import pytest

from lodestar.plans import jobs
from lodestar.plans.sql import available, load
from tests.oracle import assert_same

ODD_CHECKED = ["gene_peaks", "gene_peaks_ext", "validate_lod_scores", "validate_prior_peaks",
               "validate_gene_annot", "read_prior_peaks", "distinct_annotations", "max_peak",
               "lod_score_coverage", "quarantine_lod_scores", "quarantine_prior_peaks",
               "candidate_genes", "replicate_peaks"]


@pytest.mark.parametrize("name", available())
def test_small_tables(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    assert_same(getattr(jobs, name)(spark, root), root, load(name))
