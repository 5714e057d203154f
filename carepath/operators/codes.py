"""Diagnosis-code hierarchy and code mapping.

The hierarchy is a table ``(code, parent, kind, title)`` supplied by the user.
``flatten_hierarchy`` turns it into a lookup dimension; ``annotate_codes`` maps
any column of raw, typed codes to chapter, block and block label with two
broadcast equi-joins (4-character dotted form, then the 3-character category)
and a fixed chain of fallback rules for codes the hierarchy does not hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.text import INTEGER_SHAPE, NUMBER_SHAPE, strip_ws, title_case
from carepath.operators.dims import bounded_broadcast, fits
from carepath.session import cut_lineage

# Texts the mapping must produce verbatim for codes outside the hierarchy.
MISSING_DIAGNOSIS = "Error diagnosis missing from rdap"
UNKNOWN_BLOCK = "Unknown"
CHAPTER_B59 = "Certain infectious and parasitic diseases"
CHAPTER_U = "U00–U99 included Covid"
CHAPTER_T = "Injury, poisoning and certain other consequences of external causes"
CHAPTER_X = "Self Injury"
CHAPTER_NUMBER = "Mental and behavioural disorders"
CHAPTER_VWY = "External causes of morbidity and mortality"
BLOCK_B59 = "A00–B99"
BLOCK_NUMBER = "F00–F99"
LABEL_B59 = "A15–B99 Certain infectious and parasitic diseases"
LABEL_U = "U00–U99 Codes for special purposes (includes COVID-19)"
LABEL_T_PREFIX = "S00–T98 "
LABEL_X = "X60–X84 Intentional self-harm (Self injury)"
LABEL_NUMBER = "F00–F99 Mental and behavioural disorders"
LABEL_VWY = "V01–Y98 External causes of morbidity and mortality"

MISSING_CODE_TEXTS = ["", "NAN", "-"]
LOOKUP_KINDS = ["category", "subcategory"]


def flatten_hierarchy(tree: DataFrame, doublings: int = 3) -> DataFrame:
    """Every code with its depth, chapter (root) and outermost block, plus titles.

    The path of a code follows parent links until a null parent or a parent
    missing from the table.  Paths are built by pointer doubling: each step
    appends the path of the node the current path ends on, so ``doublings``
    joins cover ``2 ** doublings`` levels.  Each level is one row per node of
    a size-checked table; it is stored so the next level reads it plainly.  A
    path still open at the end stops the job with an error.
    """
    nodes = tree.select("code", "parent", "kind", "title")
    ship = F.broadcast if fits(nodes) else (lambda d: d)
    node = F.struct(F.col("code").alias("c"), F.col("kind").alias("k"), F.col("title").alias("t"))
    known = nodes.select(F.col("code").alias("_known"))
    cur = (nodes.join(ship(known), F.col("parent") == F.col("_known"), "left")
           .select("code", F.array(node).alias("path"), F.col("_known").alias("next")))
    for _ in range(doublings):
        cur = cut_lineage(cur)
        other = ship(cur.select(F.col("code").alias("_c"), F.col("path").alias("_path"),
                                F.col("next").alias("_next")))
        cur = (cur.join(other, F.col("next") == F.col("_c"), "left")
               .select("code",
                       F.when(F.col("_c").isNull(), F.col("path"))
                       .otherwise(F.concat(F.col("path"), F.col("_path"))).alias("path"),
                       F.col("_next").alias("next")))
    blocks = F.filter(F.col("path"), lambda x: x["k"] == "block")
    last = F.element_at(F.col("path"), -1)
    flat = cur.select(
        "code",
        F.when(F.col("next").isNotNull(),
               F.raise_error(F.lit(f"code hierarchy deeper than {2 ** doublings} levels")))
        .otherwise(F.size("path") - 1).cast("int").alias("depth"),
        last["c"].alias("chapter"), last["t"].alias("chapter_title"),
        F.when(F.size(blocks) > 0, F.element_at(blocks, -1)["c"]).alias("block"),
        F.when(F.size(blocks) > 0, F.element_at(blocks, -1)["t"]).alias("block_title"))
    return (nodes.join(flat, "code")
            .select("code", "kind", "title", "depth", "chapter", "chapter_title", "block", "block_title"))


def code_dimension(tree: DataFrame) -> DataFrame:
    """Lookup rows for categories and subcategories: code -> chapter and block."""
    flat = flatten_hierarchy(tree)
    dim = (flat.where(F.col("kind").isin(*LOOKUP_KINDS))
            .select(F.col("code").alias("dim_code"),
                    F.col("chapter_title").alias("dim_chapter"),
                    title_case(strip_ws(F.col("chapter_title"))).alias("dim_chapter_tc"),
                    F.col("block").alias("dim_block"),
                    F.col("block_title").alias("dim_block_title")))
    # Stored, because every code mapping of a job joins against it: its plan is a plain scan.
    return cut_lineage(dim)


def title_case_text(text: str) -> str:
    """Python-side title case of a fixed text, same rule as ``title_case``."""
    out = []
    prev_letter = False
    for ch in text.strip():
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


def normalized_code(raw: Column) -> tuple[Column, Column, Column]:
    """(trimmed upper text, missing flag, 4-character normalized code)."""
    t = F.upper(strip_ws(raw))
    missing = t.isNull() | t.isin(*MISSING_CODE_TEXTS)
    return t, missing, F.substring(t, 1, 4)


def annotate_codes(df: DataFrame, raw_col: str, dim: DataFrame, prefix: str,
                   want: tuple[str, ...] = ("chapter", "block", "block_label", "kept_as")) -> DataFrame:
    """Add ``{prefix}chapter``, ``{prefix}block``, ``{prefix}block_label`` and
    ``{prefix}kept_as`` for the raw codes in ``raw_col``.

    ``dim`` is ``code_dimension(tree)``; it is broadcast after a size check.
    """
    t, missing, norm = normalized_code(F.col(raw_col))
    key4 = F.concat(F.substring(norm, 1, 3), F.lit("."), F.substring(norm, 4, 1))
    key3 = F.substring(norm, 1, 3)
    small = bounded_broadcast(dim)
    d4 = small.select(*[F.col(c).alias(c + "_4") for c in small.columns])
    d3 = small.select(*[F.col(c).alias(c + "_3") for c in small.columns])
    tmp_t, tmp_m, tmp_n = f"{prefix}_t", f"{prefix}_missing", f"{prefix}_norm"
    out = (df.withColumn(tmp_t, t).withColumn(tmp_m, missing).withColumn(tmp_n, norm)
           .join(d4, F.col("dim_code_4") == F.when(~F.col(tmp_m), key4), "left")
           .join(d3, F.col("dim_code_3") == F.when(~F.col(tmp_m) & F.col("dim_code_4").isNull(), key3), "left"))
    known = F.col("dim_code_4").isNotNull() | F.col("dim_code_3").isNotNull()

    def pick(name: str) -> Column:
        return F.coalesce(F.col(f"{name}_4"), F.col(f"{name}_3"))

    n = F.col(tmp_n)
    is_missing = F.col(tmp_m)
    two = F.length(n) >= 2
    before_comma = F.substring_index(n, ",", 1)
    comma_number = before_comma.rlike(NUMBER_SHAPE) | n.rlike(NUMBER_SHAPE)
    whole_number = n.rlike(NUMBER_SHAPE)
    starts = lambda letters: F.substring(n, 1, 1).isin(*letters)

    chapter = (F.when(is_missing, F.lit(MISSING_DIAGNOSIS))
               .when(known, pick("dim_chapter"))
               .when(n == "B59", F.lit(CHAPTER_B59))
               .when(two & starts("U"), F.lit(CHAPTER_U))
               .when(two & starts("T"), F.lit(CHAPTER_T))
               .when(two & starts("X"), F.lit(CHAPTER_X))
               .when(comma_number, F.lit(CHAPTER_NUMBER))
               .when(two & starts("VWY"), F.lit(CHAPTER_VWY))
               .otherwise(n))
    block = (F.when(is_missing | F.col(tmp_t).rlike(INTEGER_SHAPE), F.lit(UNKNOWN_BLOCK))
             .when(known, pick("dim_block"))
             .when(n == "B59", F.lit(BLOCK_B59))
             .when(two & starts("T"), F.lit(CHAPTER_T))
             .when(two & starts("X"), F.lit(CHAPTER_X))
             .when(two & starts("U"), F.lit(CHAPTER_U))
             .when(whole_number, F.lit(BLOCK_NUMBER))
             .when(two & starts("VWY"), F.lit(CHAPTER_VWY))
             .otherwise(n))
    block_label = (F.when(is_missing, F.lit(MISSING_DIAGNOSIS))
                   .when(known, F.when(pick("dim_block").isNotNull(),
                                       F.concat_ws(" ", pick("dim_block"), pick("dim_block_title"))))
                   .when(n == "B59", F.lit(LABEL_B59))
                   .when(starts("U"), F.lit(LABEL_U))
                   .when(starts("T"), F.lit(LABEL_T_PREFIX + CHAPTER_T))
                   .when(starts("X"), F.lit(LABEL_X))
                   .when(comma_number, F.lit(LABEL_NUMBER))
                   .when(starts("VWY"), F.lit(LABEL_VWY))
                   .otherwise(n))
    # Title-cased chapter kept for a secondary-diagnosis set: only short tokens,
    # and only when the title-cased chapter is longer than five characters.
    chapter_tc = (F.when(is_missing, F.lit(title_case_text(MISSING_DIAGNOSIS)))
                  .when(known, pick("dim_chapter_tc"))
                  .when(n == "B59", F.lit(title_case_text(CHAPTER_B59)))
                  .when(two & starts("U"), F.lit(title_case_text(CHAPTER_U)))
                  .when(two & starts("T"), F.lit(title_case_text(CHAPTER_T)))
                  .when(two & starts("X"), F.lit(title_case_text(CHAPTER_X)))
                  .when(comma_number, F.lit(title_case_text(CHAPTER_NUMBER)))
                  .when(two & starts("VWY"), F.lit(title_case_text(CHAPTER_VWY)))
                  .otherwise(n))
    kept_as = F.when((F.length(F.col(raw_col)) <= 5) & (F.length(chapter_tc) > 5), chapter_tc)

    exprs = {"chapter": chapter, "block": block, "block_label": block_label, "kept_as": kept_as,
             "missing": is_missing, "known": known}
    for name in want:
        out = out.withColumn(f"{prefix}{name}", exprs[name])
    drop = [c + s for c in small.columns for s in ("_4", "_3")] + [tmp_t, tmp_m, tmp_n]
    return out.drop(*drop)
