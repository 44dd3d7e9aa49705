"""Jobs on genomic coordinates: location searches, overlaps and coordinate bins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.browse import searches
from facetry.frames import alias_columns
from facetry.functions.locations import (
    candidate_bin_ranges,
    feature_bin,
    parse_location,
)
from facetry.operators.intervals import Span, merge_overlaps, overlap_join
from facetry.plans import portal
from facetry.sources.tables import read_table, table_path, write_dataset

STRANDS = ("+", "-")

_COORDINATES = Span("region_start", "region_end")


def _read_searched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches.distinct_terms(
        portal.read_gene_searches(spark, data_dir, "location")
    )


def _read_gene_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.as_features(read_table(spark, data_dir, "genes"))


def parse_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each searched location and count the requests that used it."""
    terms = searches.count_requests_per_term(
        portal.read_gene_searches(spark, data_dir, "location")
    )
    parsed = F.col("place")
    return terms.withColumn("place", parse_location(F.col("term"))).select(
        *alias_columns(
            location=F.col("term"), is_valid=parsed.isNotNull(), region=parsed["region"]
        ),
        *alias_columns(
            start_pos=parsed["start"], end_pos=parsed["end"], strand=parsed["strand"]
        ),
        "request_count",
    )


def location_overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genes overlapping each searched location."""
    genes = _read_gene_features(spark, data_dir).select(
        "id", "region", "start", "end", "strand"
    )
    overlaps = searches.fetch_overlapping_features(
        genes, _read_searched_locations(spark, data_dir)
    )
    return overlaps.drop("region").toDF(
        "location", "id", "region_start", "region_end", "strand"
    )


def location_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and protein-coding genes overlapping each searched location, of any width."""
    counts = searches.count_overlapping_features(
        _read_gene_features(spark, data_dir),
        _read_searched_locations(spark, data_dir),
        row_count=F.lit(True),
        coding_count=F.col("biotype") == "protein_coding",
    )
    return counts.withColumnRenamed("term", "location")


def location_candidate_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bin ranges a backend must scan for each searched location."""
    parsed = _read_searched_locations(spark, data_dir).withColumn(
        "place", parse_location(F.col("term"))
    )
    bin_ranges = candidate_bin_ranges(F.col("place.start"), F.col("place.end"))
    return parsed.select(F.col("term").alias("location"), F.inline(bin_ranges))


def repair_location_bins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write genes with recomputed bins and return those whose stored bin was incorrect."""
    genes = read_table(spark, data_dir, "genes")
    correct_bin = feature_bin(F.col("region_start"), F.col("region_end"))
    path = table_path(portal.resolve_output_dir(spark, out_dir), "genes")
    write_dataset(genes.withColumn("_bin", correct_bin), path)
    mismatches = genes.filter(~F.col("_bin").eqNullSafe(correct_bin))
    return mismatches.select(
        "id",
        *_COORDINATES,
        *alias_columns(stored_bin=F.col("_bin"), correct_bin=correct_bin),
    )


def element_gene_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each detected element to the annotated genes it overlaps."""

    def prepare_intervals(df: DataFrame, prefix: str) -> tuple[DataFrame, Span]:
        strand = F.when(F.col("strand").isin(*STRANDS), F.col("strand"))
        valid_intervals = df.filter(_COORDINATES.is_forward()).select(
            "region", "id", *_COORDINATES, strand
        )
        prefixed_columns = [
            f"{prefix}_{name}" for name in ("id", "start", "end", "strand")
        ]
        return valid_intervals.toDF("region", *prefixed_columns), Span(
            f"{prefix}_start", f"{prefix}_end"
        )

    elements, genes = portal.read_tables(spark, data_dir, "genotypes", "genes").values()
    overlap_length = (
        F.least("element_end", "gene_end")
        - F.greatest("element_start", "gene_start")
        + 1
    )
    return overlap_join(
        *prepare_intervals(elements, "element"), *prepare_intervals(genes, "gene")
    ).select(
        "element_id",
        "gene_id",
        "region",
        *alias_columns(
            overlap_length=overlap_length,
            same_strand=F.col("element_strand") == F.col("gene_strand"),
        ),
    )


def merge_overlapping_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each region's overlapping genes into loci for a compact track."""
    genes = read_table(spark, data_dir, "genes").select("id", "region", *_COORDINATES)
    aggregations = {"row_count": F.count("*"), "gene_count": F.count_distinct("id")}
    return merge_overlaps(genes, _COORDINATES, aggregations)
