"""Main text extraction from web pages, using per-host wrapper induction.

This is the distributed implementation of :func:`voltlake.llm.wrappers.extract_articles`.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from voltlake.llm import sketches, wrappers
from voltlake.llm.batches import map_texts
from voltlake.llm.lanes import Lanes
from voltlake.llm.runtime import ship_library_to_executors, materialize_as_table
from voltlake.operators.joins import join_dimension

COHORT_PAGES = 48
HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
KEY_BYTES = 16
MERGED_LAYOUT_SCHEMA = (
    "layout binary, site binary, parent binary, slots array<int>, outline string"
)


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url`` and ``text``.

    One wrapper is induced per host, and its template is detected from all the host's distinct
    pages, so duplicates have no effect. Each task aligns about ``cohort_pages`` layouts at a time.
    A host's only page, or a page whose URL has no host, is extracted from its own markup and text.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces.
    Null HTML and pages without an article produce empty text. Ids may be null, and duplicate rows
    are preserved. Other columns are ignored, and empty input returns no rows.
    """
    ship_library_to_executors(pages.sparkSession)
    host = F.nullif(F.regexp_extract(F.lower("url"), HOST_PATTERN, 1), F.lit(""))
    page_key = _hash_key(
        F.ifnull(host, F.lit("")), F.ifnull(F.col("html").cast("string"), F.lit(""))
    )
    keyed_df = pages.select("page_id", "url", "html", page_key.alias("page"))
    site_key = F.ifnull(_hash_key(host, F.lit("")), "page")
    sketch = _map_html(sketches.sketch, sketches.SKETCH_SCHEMA).withField(
        "site", site_key
    )
    by_page = keyed_df.select("page", sketch.alias("sketch")).groupBy("page")
    counts_df = by_page.agg(
        F.first("sketch").alias("sketch"), F.count("*").alias("count")
    )
    layout_key = _hash_key(F.col("sketch.site"), F.col("sketch.outline")).alias(
        "layout"
    )
    distinct_df = materialize_as_table(
        counts_df.select("page", "count", layout_key, "sketch.*")
    )

    article_leaves_df = materialize_as_table(
        _select_article_leaves(distinct_df, max(cohort_pages, 2))
    )
    leaves = _map_html(sketches.pack_leaves, "binary").alias("leaves")
    packed_df = keyed_df.select("page_id", "url", "page", leaves)
    joined_df = Lanes.plan(distinct_df, "page", "page_id").join(
        packed_df, article_leaves_df, "left"
    )
    text = _map_columns(sketches.join_leaves, "string", "leaves", "chosen")
    return joined_df.select("page_id", "url", text.alias("text"))


def _select_article_leaves(pages: DataFrame, cohort_size: int) -> DataFrame:
    """Return each distinct ``page`` with the indices of its article's leaves as ``chosen``."""
    layouts_df = materialize_as_table(
        pages.groupBy("layout", "site", "outline").count()
    )
    salt_plan = Lanes.plan(layouts_df, "layout", "page")
    slot_map_df = _places(layouts_df, cohort_size)
    page_lines_df = pages.select("page", "layout", "story", "lines")
    aligned_df = materialize_as_table(salt_plan.join(page_lines_df, slot_map_df))
    lines_df = _explode_with_slot_ids(aligned_df, F.col("lines"), "page")
    slots_df, constants_df = _vote_on_template(aligned_df, lines_df)

    classified_df = join_dimension(lines_df, slots_df, "slot").withColumn(
        "line", F.xxhash64("slot", "text")
    )
    template_df = join_dimension(classified_df, constants_df, "line").where(
        "is_furniture OR is_constant"
    )
    template_blocks_df = template_df.groupBy("page").agg(
        F.collect_list("block").alias("template")
    )
    annotated_df = pages.select("page", "layout", "tree").join(
        template_blocks_df, "page", "left"
    )
    annotated_df = materialize_as_table(
        annotated_df.withColumn("template", F.ifnull("template", F.array()))
    )

    roles_df = materialize_as_table(
        _assign_slot_roles(annotated_df, slot_map_df, slots_df)
    )
    leaf_indices = _map_columns(
        sketches.choose_leaves, "array<int>", "tree", "template", "roles"
    )
    return salt_plan.join(annotated_df, roles_df).select(
        "page", leaf_indices.alias("chosen")
    )


def _places(layouts_df: DataFrame, cohort_size: int) -> DataFrame:
    """Map each ``layout`` to its ``site`` and the indices of its ``slots`` in the site's wrapper.

    Layouts are aligned in cohorts, and the results are merged recursively until each site has one.
    """
    sites_df = layouts_df.groupBy("site").agg(
        F.ceil(F.count("*") / cohort_size).alias("cohorts")
    )
    large_sites_df = materialize_as_table(sites_df.where("cohorts > 1"))
    cohort_key = _hash_key(
        F.col("site"), F.pmod(F.xxhash64("layout"), "cohorts").cast("string")
    )
    cohorts_df = join_dimension(layouts_df, large_sites_df, "site").withColumn(
        "parent", cohort_key
    )
    merged_df = materialize_as_table(
        cohorts_df.groupBy("site", "parent").applyInArrow(_merge, MERGED_LAYOUT_SCHEMA)
    )
    if large_sites_df.isEmpty():
        return merged_df.select("layout", "site", "slots")
    parents_df = merged_df.where("parent IS NOT NULL AND outline IS NOT NULL")
    parent_slots_df = _places(
        parents_df.select(F.col("parent").alias("layout"), "site", "outline"),
        cohort_size,
    )
    joined_df = merged_df.join(
        parent_slots_df.select("layout", "slots").toDF("parent", "above"),
        "parent",
        "left",
    )
    slots = F.transform("slots", lambda slot: F.ifnull(F.col("above")[slot], slot))
    return materialize_as_table(
        joined_df.select("layout", "site", slots.alias("slots"))
    )


def _merge(cohort: pa.Table) -> pa.Table:
    """Align layouts deterministically, longest first. Only the first row has the merged outline."""
    outlines = cohort["outline"].to_pylist()
    keys = cohort["layout"].to_pylist()
    order = sorted(range(len(keys)), key=lambda i: (-len(outlines[i]), keys[i]))
    outline, slots = sketches.merge_outlines([outlines[i] for i in order])
    table = cohort.select(["layout", "site", "parent"]).take(order)
    table = table.append_column("slots", pa.array(slots, pa.list_(pa.int32())))
    return table.append_column(
        "outline", pa.array([outline] + [None] * (len(order) - 1))
    )


def _vote_on_template(
    aligned_df: DataFrame, lines_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Classify each text slot and find the constant lines, counting each ``story`` once."""
    stories_df = aligned_df.groupBy("site", "story").agg(
        *(F.min_by(name, "page").alias(name) for name in ("slots", "lines"))
    )
    # Add one null-text entry per slot, so the same aggregation also counts the stories per slot.
    entries = F.expr(
        """array_union(
            transform(lines, l -> named_struct('slot', l.slot, 'text', l.text, 'size', l.size)),
            transform(lines, l -> named_struct('slot', l.slot, 'text', bigint(null), 'size', 0)))"""
    )
    filtered_df = stories_df.withColumn(
        "lines", F.filter("lines", lambda line: line["size"] > 0)
    )
    counts_df = materialize_as_table(
        _explode_with_slot_ids(filtered_df, entries)
        .groupBy("slot", "text", "size")
        .count()
    )
    count = F.col("count")
    story_count = F.col("voters")
    size = F.col("size")
    story_counts_df = counts_df.where(F.isnull("text")).select(
        "slot", count.alias("voters")
    )
    texts_df = join_dimension(
        counts_df.where(F.isnotnull("text")), story_counts_df, "slot"
    )
    is_constant = count >= wrappers.CONSTANT_SHARE * story_count
    is_recurring = F.sum(
        F.when(count > 1, count).otherwise(0)
    ) >= wrappers.ROTATING_SHARE * F.sum(count)
    slot_stats_df = texts_df.groupBy("slot").agg(
        F.max(story_count).alias("voters"),
        F.every(is_constant).alias("never_varies"),
        F.sum(count * F.when(is_constant, size).otherwise(-size)).alias("excess"),
        (is_recurring & (F.max(size) <= wrappers.ROTATING_CHARACTERS)).alias("rotates"),
    )
    slot_types_df = lines_df.groupBy("slot", "tag").agg(
        (F.sum(2 * F.col("linked").cast("long") - size) > 0).alias("is_menu"),
        ((F.col("tag") == "h1") & (F.min("text") != F.max("text"))).alias(
            "is_headline"
        ),
    )
    has_min_support = story_count >= wrappers.CONSTANT_LINE_STORIES
    is_prose = F.col("tag").isin(*sorted(wrappers.PROSE_TAGS))
    is_boilerplate = ~is_prose & (
        F.col("is_menu") | (has_min_support & F.col("rotates"))
    )
    is_trusted = F.when(
        F.col("never_varies"),
        (story_count >= wrappers.CONSTANT_SLOT_STORIES) & (F.col("tag") != "h1"),
    ).otherwise(has_min_support & (F.col("excess") < 0))
    flags = is_boilerplate.alias("is_furniture"), is_trusted.alias("is_trusted")
    slots_df = materialize_as_table(
        slot_types_df.join(slot_stats_df, "slot", "left").select(
            "slot", "is_headline", *flags
        )
    )
    constants_df = texts_df.where(is_constant).join(
        slots_df.where("is_trusted"), "slot", "left_semi"
    )
    line_key = F.xxhash64("slot", "text").alias("line")
    return slots_df, materialize_as_table(
        constants_df.select(line_key, F.lit(True).alias("is_constant"))
    )


def _assign_slot_roles(
    annotated_df: DataFrame, slot_map_df: DataFrame, slots_df: DataFrame
) -> DataFrame:
    """Return the slot ``roles`` of each ``layout``, aggregated over all pages of the site."""
    metrics = _map_columns(
        sketches.measure, f"array<{sketches.MEASURE_SCHEMA}>", "tree", "template"
    )
    aggregations = [F.sum(name).alias(name) for name in ("blocks", "weight", "size")]
    aggregations.append(F.max("repeats").alias("repeats"))
    metrics_df = annotated_df.select("layout", F.inline(metrics)).withColumnRenamed(
        "slot", "number"
    )
    slot_ids_df = slot_map_df.select(
        "layout", "site", F.posexplode("slots").alias("number", "slot")
    )
    slot_ids_df = slot_ids_df.select(
        "layout", "number", F.xxhash64("site", "slot").alias("slot")
    )
    layout_stats_df = metrics_df.groupBy("layout", "number", "shape").agg(*aggregations)
    shape_stats_df = (
        layout_stats_df.join(slot_ids_df, ["layout", "number"])
        .groupBy("slot", "shape")
        .agg(*aggregations)
    )
    is_repeated = F.col("repeats")
    size = F.col("size")
    repeated_size = F.sum(F.when(is_repeated, size))
    total_size = F.sum(F.when(F.isnull("shape"), size))
    shapes = F.concat_ws(" ", F.collect_list(F.when(is_repeated, F.col("shape"))))
    slot_stats_df = shape_stats_df.groupBy("slot").agg(
        (F.sum("weight") / F.sum("blocks")).alias("typical"),
        F.when(repeated_size > wrappers.THREAD_SHARE * total_size, shapes)
        .otherwise("")
        .alias("entry_shapes"),
    )
    roles_df = slot_stats_df.join(
        slots_df.select("slot", "is_headline"), "slot", "left"
    )
    roles_df = materialize_as_table(roles_df.fillna({"is_headline": False}))
    sorted_roles = F.sort_array(
        F.collect_list(F.struct("number", *roles_df.columns[1:]))
    )
    by_layout = join_dimension(slot_ids_df, roles_df, "slot").groupBy("layout")
    return by_layout.agg(F.to_json(sorted_roles).alias("roles"))


def _explode_with_slot_ids(
    pages: DataFrame, items: Column, *keep_columns: str
) -> DataFrame:
    """Explode ``items`` into rows, replacing each page-local ``slot`` index with a global id."""
    items_with_ids = F.transform(
        items,
        lambda item: item.withField(
            "slot", F.xxhash64("site", F.col("slots")[item["slot"]])
        ),
    )
    return pages.select(*keep_columns, F.inline(items_with_ids))


def _hash_key(namespace: Column, content: Column) -> Column:
    payload = F.concat(namespace.cast("binary"), F.lit(b"/"), content.cast("binary"))
    return F.substring(F.unhex(F.sha2(payload, 256)), 1, KEY_BYTES)


def _map_html(function: Callable, result_type: str) -> Column:
    return map_texts("html", _to_batch_function(function, result_type), result_type)


def _map_columns(function: Callable, result_type: str, *columns: str) -> Column:
    return F.arrow_udf(_to_batch_function(function, result_type), result_type)(*columns)


def _to_batch_function(function: Callable, result_type: str) -> Callable[..., pa.Array]:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        results = map(function, *(column.to_pylist() for column in columns))
        return pa.array(list(results), arrow_type)

    return apply_to_batch
