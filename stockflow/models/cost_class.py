"""Predict an item's cost class from its names and other properties."""

from functools import reduce
from itertools import count

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, expr, lit

from stockflow.config import DEFAULT_RULES, InboundRules
from stockflow.operators.bounded import collect_bounded
from stockflow.operators.filters import filter_not_null
from stockflow.operators.joins import join_skewed
from stockflow.quality.items import SHEET_PROPERTIES
from stockflow.session import run_concurrently
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import materialize

# Terms are hashed before aggregation, which caps the number of terms per item regardless of text length.
_TERM_BUCKETS = 1 << 13


def _words(text_col: str) -> str:
    return f"explode(array_distinct(regexp_extract_all(lower({text_col}), r'[\\p{{L}}\\p{{N}}]+', 0)))"


def _term_set_sql(condition: str = "true") -> str:
    return f"collect_set(pmod(hash(term), {_TERM_BUCKETS})) FILTER (WHERE term IS NOT NULL AND {condition})"


def extract_item_terms(
    warehouse: Warehouse, rules: InboundRules = DEFAULT_RULES
) -> DataFrame:
    """Return each item's hashed name, property and note terms, and its `known_class` if it has one."""
    materials = (
        filter_not_null(warehouse["materials"], "item_id")
        .select("item_id", "site", "item_code")
        .distinct()
    )
    site_terms = warehouse["site_items"].selectExpr(
        "site", "item_code", f"{_words('item_name')} AS term"
    )
    site_terms = site_terms.groupBy("site", "item_code").agg(
        expr(f"{_term_set_sql()} AS terms")
    )
    name_terms = (
        join_skewed(materials, site_terms, ["site", "item_code"], "left")
        .selectExpr("item_id", "explode_outer(terms) AS term")
        .groupBy("item_id")
        .agg(expr("collect_set(term) AS name_terms"))
    )

    props = warehouse["item_props"]
    is_cost = col("prop_name") == rules.cost_property
    property_terms = (
        props.filter(~is_cost)
        .withColumn("is_note", col("prop_name") == SHEET_PROPERTIES["note"])
        .selectExpr(
            "item_id", "is_note", "prop_name", f"{_words('prop_value')} AS word"
        )
        .selectExpr("item_id", "is_note", "concat(prop_name, '=', word) AS term")
        .groupBy("item_id")
        .agg(
            expr(f"{_term_set_sql('NOT is_note')} AS prop_terms"),
            expr(f"{_term_set_sql('is_note')} AS note_terms"),
        )
    )
    known_classes = (
        props.filter(is_cost)
        .join(
            warehouse["rates"].selectExpr("cost_class AS prop_value"),
            "prop_value",
            "left_semi",
        )
        .groupBy("item_id")
        .agg(
            expr(
                "if(min(prop_value) = max(prop_value), min(prop_value), NULL) AS known_class"
            )
        )
    )
    return (
        name_terms.join(property_terms, "item_id", "left")
        .join(known_classes, "item_id", "left")
        .selectExpr(
            "item_id",
            "known_class",
            "name_terms",
            "coalesce(prop_terms, array()) AS prop_terms",
            "coalesce(note_terms, array()) AS note_terms",
        )
    )


def _with_features(items: DataFrame) -> DataFrame:
    """Add `features`. Name terms keep full weight; the rest are normalised so a long note cannot dominate."""
    # Terms are already hash buckets, so map each one directly to a feature instead of hashing again.
    vocabulary = [str(bucket) for bucket in range(_TERM_BUCKETS)]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms")
    output_cols = {
        "name_terms": "names",
        "prop_terms": "prop_counts",
        "note_terms": "note_counts",
    }
    items = items.withColumns(
        {input_col: col(input_col).cast("array<string>") for input_col in output_cols}
    )
    stages = [
        *(
            vectorizer.copy().setInputCol(input_col).setOutputCol(output_col)
            for input_col, output_col in output_cols.items()
        ),
        Normalizer(inputCol="prop_counts", outputCol="props", p=2.0),
        Normalizer(inputCol="note_counts", outputCol="notes", p=1.0),
        VectorAssembler(inputCols=["names", "props", "notes"], outputCol="features"),
    ]
    return PipelineModel(stages).transform(items)


def _assign_folds(
    items: DataFrame, folds: int
) -> tuple[DataFrame, dict[int, set[str]]]:
    """Return the items with a hash-based `fold`, and the classes in each fold.

    With two or more labelled items, the hash is reseeded until they span at least two folds.
    """
    # A single labelled item gets its own fold, so it is in the training set for all other items.
    too_few_labels = filter_not_null(items, "known_class").count() < 2
    for seed in count():
        fold_sql = (
            "int(known_class IS NULL)"
            if too_few_labels
            else f"pmod(hash({seed}, item_id), {folds})"
        )
        items_with_fold = items.selectExpr("*", f"{fold_sql} AS fold")
        class_counts = (
            filter_not_null(items_with_fold, "known_class")
            .groupBy("fold", "known_class")
            .count()
        )
        class_rows = collect_bounded(class_counts, "cost classes")
        if too_few_labels or len({row.fold for row in class_rows}) > 1:
            break
    return items_with_fold, {
        fold: {row.known_class for row in class_rows if row.fold == fold}
        for fold in range(folds)
    }


def predict_classes(items: DataFrame, folds: int = 5) -> DataFrame:
    """Return a `predicted_class` and `confidence` for each item from `extract_item_terms`.

    Each fold is scored by a naive Bayes model trained on the other folds. No model sees the label of
    an item it scores, so a high-confidence mismatch suggests that the known class may be wrong.
    """
    if folds < 2:
        raise ValueError("At least two folds are needed")
    items, fold_classes = _assign_folds(materialize(items, "items"), folds)
    items = _with_features(items)

    def predict_fold(fold: int) -> DataFrame:
        held_out = items.filter(f"fold = {fold}")
        class_names = sorted(
            {
                name
                for other_fold, classes in fold_classes.items()
                if other_fold != fold
                for name in classes
            }
        )
        if not class_names:
            return held_out.selectExpr(
                "item_id",
                "known_class",
                "string(NULL) AS predicted_class",
                "0D AS confidence",
            )
        class_array = lit(class_names)
        training = items.filter(f"fold != {fold} AND known_class IS NOT NULL")
        label = array_position(class_array, col("known_class")) - 1
        model = NaiveBayes(smoothing=0.1).fit(training.withColumn("label", label))
        return model.transform(held_out).select(
            "item_id",
            "known_class",
            class_array[col("prediction").cast("int")].alias("predicted_class"),
            array_max(vector_to_array("probability")).alias("confidence"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(items.sparkSession, predict_fold, range(folds)),
    )
