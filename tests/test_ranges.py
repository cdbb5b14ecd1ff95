"""Range jobs: one dataset's genes by position, checked against the whole-table jobs.

Where every gene of a dataset votes the same start unit, restricting the
genes cannot change the vote, so a range job must return exactly the
whole-table rows of the range's genes.
"""

import pytest

from lodestar.plans import jobs
from tests.oracle import spark_rows

RANGES = [(0, 4), (3, 3), (10 ** 6, 10 ** 6 + 5)]


def _datasets(spark, root):
    rows = jobs.load_dataset(spark, root).select("dataset_id").distinct().collect()
    return sorted(r["dataset_id"] for r in rows)


def _genes_in(spark, root, dataset_id, first, last):
    rows = (jobs.select_gene_range(spark, root, dataset_id, first, last)
            .select("gene_id").distinct().collect())
    return {r["gene_id"] for r in rows}


def _restricted(rows, dataset_id, genes):
    return sorted((r for r in rows if r[0] == dataset_id and r[1] in genes), key=repr)


@pytest.mark.parametrize("job,whole", [("gene_peaks_range", "gene_peaks"),
                                       ("gene_peaks_ext_range", "gene_peaks_ext")])
def test_range_is_the_whole_result_of_its_genes(spark, data_dir, job, whole):
    root = f"{data_dir}/sf0.001"
    columns, all_rows = spark_rows(getattr(jobs, whole)(spark, root))
    for dataset_id in _datasets(spark, root)[:2]:
        for first, last in RANGES:
            genes = _genes_in(spark, root, dataset_id, first, last)
            got_columns, got = spark_rows(getattr(jobs, job)(spark, root, dataset_id, first, last))
            assert got_columns == columns
            assert sorted(got, key=repr) == _restricted(all_rows, dataset_id, genes), \
                (dataset_id, first, last)
            if not genes:
                assert got == []
