"""Summary reports over the stage tables: grouped statistics, labels and top-k extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import GROWTH_AREA_LGAS, TIER_ORDER
from ..functions import geometry as G


def _r(c, dp: int) -> Column:
    return F.round(c, dp)


def zone_shape_stats(features: DataFrame) -> DataFrame:
    return (
        features.filter(F.col("zone_code").isNotNull())
        .groupBy("zone_code")
        .agg(
            F.count(F.lit(1)).alias("parcel_count"),
            _r(F.avg("area_sqm"), 2).alias("avg_area_sqm"),
            _r(F.min("area_sqm"), 2).alias("min_area_sqm"),
            _r(F.max("area_sqm"), 2).alias("max_area_sqm"),
            _r(F.avg("compactness_index"), 4).alias("avg_compactness"),
            _r(F.avg("aspect_ratio"), 4).alias("avg_aspect_ratio"),
            F.count_if("below_min_area_500").alias("below_500sqm_count"),
            F.count_if("narrow_lot").alias("narrow_lot_count"),
        )
    )


def lga_size_stats(features: DataFrame) -> DataFrame:
    return (
        features.filter(F.col("lga_name").isNotNull())
        .groupBy("lga_name")
        .agg(
            F.count(F.lit(1)).alias("parcel_count"),
            _r(F.avg("area_sqm"), 2).alias("avg_area_sqm"),
            _r(F.min("area_sqm"), 2).alias("min_area_sqm"),
            _r(F.max("area_sqm"), 2).alias("max_area_sqm"),
            F.count_if("below_min_area_500").alias("below_500sqm_count"),
        )
        .withColumn("pct_below_500sqm", _r(100.0 * F.col("below_500sqm_count") / F.col("parcel_count"), 2))
    )


def zone_topology_stats(topology: DataFrame) -> DataFrame:
    return (
        topology.filter(F.col("zone_code").isNotNull())
        .groupBy("zone_code")
        .agg(
            F.count(F.lit(1)).alias("parcel_count"),
            _r(F.avg("num_adjacent_parcels"), 2).alias("avg_neighbors"),
            _r(F.avg("total_shared_boundary_m"), 2).alias("avg_shared_boundary_m"),
            _r(F.avg("longest_shared_boundary_m"), 2).alias("avg_longest_shared_m"),
            F.count_if("is_internal_lot").alias("internal_lot_count"),
            F.count_if("has_long_shared_boundary").alias("good_consolidation_count"),
        )
    )


def zone_frontage_stats(frontage: DataFrame, topology: DataFrame) -> DataFrame:
    f = frontage.join(topology.select("parcel_id", "zone_code"), "parcel_id")
    return (
        f.filter(F.col("zone_code").isNotNull())
        .groupBy("zone_code")
        .agg(
            F.count(F.lit(1)).alias("parcel_count"),
            _r(F.avg("num_road_frontages"), 2).alias("avg_road_frontages"),
            _r(F.avg("total_frontage_m"), 2).alias("avg_total_frontage_m"),
            _r(F.avg("longest_frontage_m"), 2).alias("avg_longest_frontage_m"),
            F.count_if("is_corner_lot").alias("corner_lot_count"),
            F.count_if("has_laneway_access").alias("laneway_access_count"),
            F.count_if("meets_min_frontage_15m").alias("meets_min_frontage_count"),
            _r(F.avg("frontage_to_perimeter_ratio"), 4).alias("avg_frontage_ratio"),
        )
    )


def distance_band_stats(centre_prox: DataFrame) -> DataFrame:
    d = F.col("nearest_any_ac_m")
    band = (
        F.when(d <= 400, "0-400m")
        .when(d <= 800, "400-800m")
        .when(d <= 1200, "800-1200m")
        .when(d <= 1600, "1200-1600m")
        .otherwise(">1600m")
    )
    return (
        centre_prox.withColumn("distance_band", band)
        .groupBy("distance_band")
        .agg(F.count(F.lit(1)).alias("parcel_count"), _r(F.avg(d), 0).alias("avg_distance_m"))
    )


def zone_score_stats(scores: DataFrame) -> DataFrame:
    s = F.col("suitability_score")
    return (
        scores.filter(F.col("zone_code").isNotNull())
        .groupBy("zone_code")
        .agg(
            F.count(F.lit(1)).alias("parcel_count"),
            _r(F.avg(s), 2).alias("avg_score"),
            F.min(s).alias("min_score"),
            F.max(s).alias("max_score"),
            F.count_if(s >= 80).alias("high_priority_count"),
            F.count_if((s >= 60) & (s < 80)).alias("medium_priority_count"),
            F.count_if(s < 60).alias("low_priority_count"),
        )
    )


def shape_classification(features: DataFrame) -> DataFrame:
    c, a, e = F.col("compactness_index"), F.col("aspect_ratio"), F.col("elongation_index")
    quality = F.when(c >= 0.7, "Excellent").when(c >= 0.5, "Good").when(c >= 0.3, "Fair").otherwise("Poor")
    lot_type = F.when((a >= 0.8) & (a <= 1.2), "Square").when(a < 0.8, "Deep").otherwise("Wide")
    prio = (
        F.when(F.col("is_sliver"), "Data Quality")
        .when(F.col("below_min_area_500") | F.col("narrow_lot") | F.coalesce(c < 0.3, F.lit(False)), "High Priority")
        .when(e > 3, "Medium Priority")
        .otherwise("Low Priority")
    )
    return features.filter(F.col("zone_code").isNotNull()).select(
        "parcel_id", "zone_code", "lga_name", "area_sqm", "compactness_index", "aspect_ratio", "elongation_index",
        quality.alias("shape_quality"), lot_type.alias("lot_type"), prio.alias("consolidation_priority"),
    )


def hull_efficiency_report(features: DataFrame) -> DataFrame:
    return features.select(
        "parcel_id", "zone_code", "area_sqm", _r(F.col("hull_area"), 2).alias("hull_area_sqm"), "hull_efficiency"
    )


def frontage_deficient(frontage: DataFrame, topology: DataFrame) -> DataFrame:
    t = topology.select("parcel_id", "zone_code", "area_sqm", "num_adjacent_parcels", "longest_shared_boundary_m")
    f = frontage.join(t, "parcel_id")
    z = F.col("zone_code")
    res = z.startswith("GRZ") | z.startswith("NRZ") | z.startswith("RGZ")
    L, n, k = F.col("longest_frontage_m"), F.col("num_adjacent_parcels"), F.col("num_road_frontages")
    rec = (
        F.when((L < 10) & (n > 0), "High Priority - Very narrow frontage with neighbors")
        .when((L < 15) & (n > 0), "High Priority - Below min frontage with neighbors")
        .when(k == 0, "High Priority - No road frontage (battle-axe lot)")
        .when((F.col("frontage_to_perimeter_ratio") < 0.15) & (n > 0), "Medium Priority - Low frontage ratio with neighbors")
        .otherwise("Low Priority")
    )
    return f.filter(res & ((L < 15) | (k == 0))).select(
        "parcel_id", "zone_code", "area_sqm", "num_road_frontages", "longest_frontage_m", "is_corner_lot",
        "has_laneway_access", "frontage_to_perimeter_ratio", "num_adjacent_parcels", "longest_shared_boundary_m",
        rec.alias("frontage_recommendation"),
    )


def score_distribution(scores: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of scores with every bin present, plus the mean and median.

    The four summary numbers come back to the driver as scalars; the binning
    is a grouped count on the executors.
    """
    s = F.col("suitability_score")
    hist = score_histogram(scores)
    spark = scores.sparkSession
    lo, hi = (hist[0][0], hist[-1][0]) if hist else (None, None)
    st = {"mean": _hist_mean(hist), "median": _hist_quantile(hist, 0.5, average_middle=True)} if hist else {}
    if lo is None:
        return spark.createDataFrame(
            [], "bin int, bin_start double, bin_end double, parcel_count bigint, mean_score double, median_score double"
        )
    width = (hi - lo) / bins
    if hi == lo:
        b = F.lit(1)
    else:
        # bins * (s - lo) and (hi - lo) are exact integers, so a score on a bin edge lands in that bin
        b = F.least(F.floor(F.lit(bins) * (s - F.lit(lo)) / F.lit(hi - lo)) + 1, F.lit(bins))
    counts = scores.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("parcel_count"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
        (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("bin_end"),
        F.coalesce("parcel_count", F.lit(0)).cast("bigint").alias("parcel_count"),
        F.lit(float(st["mean"])).alias("mean_score"),
        F.lit(float(st["median"])).alias("median_score"),
    )


def score_histogram(scores: DataFrame, col: str = "suitability_score") -> list[tuple[int, int]]:
    """Sorted (score, rows) pairs. Scores are bounded integers, so this list has
    at most a few hundred entries however many parcels are scored; exact
    medians and quantiles come from it without gathering the rows anywhere."""
    rows = scores.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")).collect()
    return sorted((r[0], r[1]) for r in rows)


def _hist_mean(hist: list[tuple[int, int]]) -> float:
    n = sum(c for _, c in hist)
    return sum(v * c for v, c in hist) / n


def _hist_quantile(hist: list[tuple[int, int]], p: float, average_middle: bool = False) -> float:
    """The value at sorted position ceil(p*n) (1-based); for p = 0.5 with an even
    count and ``average_middle``, the mean of the two middle values."""
    import math

    n = sum(c for _, c in hist)

    def at(k: int) -> int:
        seen = 0
        for v, c in hist:
            seen += c
            if seen >= k:
                return v
        return hist[-1][0]

    if average_middle and n % 2 == 0:
        return (at(n // 2) + at(n // 2 + 1)) / 2.0
    if average_middle:
        return float(at(n // 2 + 1))
    return float(at(max(1, math.ceil(p * n))))


def pair_stats(pairs: DataFrame, scores: DataFrame) -> DataFrame:
    """One summary row over same-zone pairs of ``scored_pairs`` (LGA of parcel_1)."""
    lga = scores.select(F.col("parcel_id").alias("parcel_1"), F.col("lga_name"))
    p = pairs.filter(F.col("zone_1") == F.col("zone_2")).join(lga, "parcel_1", "left")
    c = F.col("combined_score")
    area = F.col("area_1_sqm") + F.col("area_2_sqm")
    return p.agg(
        F.count(F.lit(1)).alias("total_pairs"),
        F.count_if(c >= 150).alias("excellent_pairs"),
        F.count_if((c >= 120) & (c < 150)).alias("very_good_pairs"),
        F.count_if((c >= 100) & (c < 120)).alias("good_pairs"),
        _r(F.avg(c), 1).alias("avg_combined_score"),
        _r(F.avg("shared_boundary_m"), 1).alias("avg_shared_boundary_m"),
        _r(F.avg(area), 1).alias("avg_combined_area_sqm"),
        F.max(c).cast("int").alias("max_combined_score"),
        _r(F.sum(area) / 10000.0, 2).alias("total_area_hectares"),
        F.count_distinct("lga_name").alias("num_lgas"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array("zone_1", "zone_2"))))).alias("zones_involved"),
    )


def tier_stats(cands: DataFrame) -> DataFrame:
    """Per tier: count, mean score, mean and total area, and the Tier 1-2 share of all rows."""
    from pyspark.sql import Window

    per = cands.groupBy("suitability_tier").agg(
        F.count(F.lit(1)).alias("parcel_count"),
        _r(F.avg("suitability_score"), 2).alias("avg_score"),
        _r(F.avg("area_sqm"), 2).alias("avg_area_sqm"),
        _r(F.sum("area_sqm"), 2).alias("total_area_sqm"),
    )
    # at most five tier rows, so an unpartitioned window here is tiny
    everything = Window.partitionBy()
    top = F.when(F.col("suitability_tier").isin(*TIER_ORDER[:2]), F.col("parcel_count")).otherwise(0)
    return per.withColumn(
        "top_tier_share_pct",
        _r(100.0 * F.sum(top).over(everything) / F.sum("parcel_count").over(everything), 1),
    )


def lga_stats(flat: DataFrame) -> DataFrame:
    return (
        flat.filter(F.col("lga_name").isNotNull())
        .groupBy("lga_name")
        .agg(
            F.count(F.lit(1)).alias("parcel_count"),
            _r(F.avg("suitability_score"), 2).alias("avg_score"),
            F.count_if(F.col("suitability_score") >= 80).alias("high_priority_count"),
        )
        .withColumn("growth_area", F.col("lga_name").isin(*GROWTH_AREA_LGAS))
    )


def top_by(df: DataFrame, order: list[Column], n: int, pos: str = "position", offset: int = 0) -> DataFrame:
    """The rows at places offset+1 .. offset+n of ``order``, with their 1-based place in ``pos``.

    ``offset + n`` bounds the rows kept, so the sort plans as a distributed
    top-k (``TakeOrderedAndProject``) and only those rows are numbered.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(offset + n)
    out = top.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out.filter(F.col(pos) > offset)


def geojson_ll(geom_ll: Column) -> Column:
    return G.to_geojson(geom_ll)


@dataclass(frozen=True)
class MapFilter:
    """The map's filters, all of which must hold; one that is left empty is not set.

    Text is compared exactly. Excluding growth areas keeps only parcels known not to lie in one.
    """

    zone: str = ""
    tiers: tuple[str, ...] = ()
    lga: str = ""
    min_score: int | None = None
    exclude_growth_areas: bool = False

    def apply(self, cands: DataFrame) -> DataFrame:
        if self.zone:
            cands = cands.where(F.col("zone_code") == self.zone)
        if self.tiers:
            cands = cands.where(F.col("suitability_tier").isin(*self.tiers))
        if self.lga:
            cands = cands.where(F.col("lga_name") == self.lga)
        if self.min_score is not None:
            cands = cands.where(F.col("suitability_score") >= self.min_score)
        if self.exclude_growth_areas:
            cands = cands.where(~F.col("is_growth_area_lga"))
        return cands


NO_FILTER = MapFilter()

FILTERS = ("zone_code", "suitability_tier", "lga_name")


def map_filter_counts(cands: DataFrame) -> DataFrame:
    """Candidates behind every combination of the map's filters; NULL means that a filter is not set.

    A candidate without a value, or with an empty one, counts only where that filter is not set. Excluding growth
    areas keeps those known not to lie in one. The candidates are counted once by their values, and all combinations
    are added up from these counts.
    """
    values = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in FILTERS]
    score = F.col("suitability_score")
    counts = cands.select(*values, "is_growth_area_lga", "suitability_score").groupBy(*FILTERS, "is_growth_area_lga").agg(
        F.count(F.lit(1)).alias("n"), F.min(score).alias("low"), F.max(score).alias("high")
    )
    excluded = F.when(~F.col("is_growth_area_lga"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    cube = counts.select(*FILTERS, "n", "low", "high", F.explode(excluded).alias("exclude_growth_areas"))
    sets = [[c for k, c in enumerate(FILTERS) if on >> k & 1] + ["exclude_growth_areas"] for on in range(1 << len(FILTERS))]
    cube = cube.groupingSets([[F.col(c) for c in s] for s in sets], *FILTERS, "exclude_growth_areas").agg(
        F.sum("n").alias("parcel_count"), F.min("low").alias("min_score"), F.max("high").alias("max_score"),
        *[F.grouping(c).alias(f"any_{c}") for c in FILTERS],
    )
    for c in FILTERS:
        cube = cube.where((F.col(f"any_{c}") == 1) | F.col(c).isNotNull())
    return cube.select(*FILTERS, "exclude_growth_areas", "parcel_count", "min_score", "max_score")
