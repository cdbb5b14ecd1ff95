"""lodestar: expression QTL peak finding and genome scans as Spark jobs.

The package turns stored LOD scores (or expression and genotype tables) into
per-gene eQTL peak summaries: the marker nearest the gene, the genome-wide
strongest marker, the strongest cis (local) and trans (distal) markers, and
the re-scoring of an earlier run's peaks.  Every step is a DataFrame
transformation; Python workers are used only for the linear algebra of the
genome scan.
"""

__version__ = "0.1.0"
