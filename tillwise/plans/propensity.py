"""Pipeline that retrains the visit and spend models, generates predictions and compares with earlier runs."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.campaigns.segments import Segment
from tillwise.codes import MEMBER_COL, WEEK_COL
from tillwise.config import DEFAULTS, RunConfig
from tillwise.operators.rows import (
    create_literal_table,
    melt,
    union_all,
    union_labelled,
)
from tillwise.plans.resume import Progress
from tillwise.propensity import metrics, workflow
from tillwise.propensity.forest import Forest
from tillwise.propensity.models import Trainer
from tillwise.propensity.workflow import SPEND_MODEL, VISIT_MODEL
from tillwise.session import run_in_parallel, shared_property
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import Tables

TRAINING_TABLE = "propensity/training_table"
SCORING_TABLE = "propensity/scoring_table"
SCORES = "propensity/scores"
METRIC_HISTORY = "propensity/history/metrics"
FEATURE_HISTORY = "propensity/history/features"
FEATURE_REPORT = "propensity/feature_report"

MODELS = {"visit": VISIT_MODEL, "spend": SPEND_MODEL}
TOP_FEATURES = 10


@dataclass(frozen=True)
class RefreshDesign:
    """Configuration for retraining the models.

    population, weeks_per_member: training row selection; see `trip_training_set` and `trim_and_sample_training`.
    training: options for `Trainer`, such as `sample_share`, the fraction sampled before the train/test split.
    forest: fields of `Forest`.
    first_fit, spend_kind: model types. Both default to `forest`; the respective alternatives are `logistic` and `lasso`.
    """

    population: Segment | None = None
    weeks_per_member: int = 2
    training: Mapping = field(default_factory=dict)
    forest: Mapping[str, int] = field(default_factory=dict)
    first_fit: str = "forest"
    spend_kind: str = "forest"


class ModelRefresh:
    """Stages of a retraining run. They exchange data only through persisted outputs, so any can be resumed."""

    def __init__(self, tables: Tables, progress: Progress, design: RefreshDesign):
        self.tables = tables
        self.progress = progress
        self.out = progress.out
        self.design = design
        self.forest = Forest(**design.forest)

    @shared_property
    def trainer(self) -> Trainer:
        return Trainer(
            self.out.read(TRAINING_TABLE),
            self.tables.config.seed,
            **self.design.training,
        )

    def training_table(self) -> None:
        training_df = workflow.training_rows(self.tables, self.design.population)
        sampled_df = workflow.trim_and_sample(
            training_df, self.design.weeks_per_member, self.tables.config.seed
        )
        self.out.table(TRAINING_TABLE, sampled_df)

    def scoring_table(self) -> None:
        self.out.table(SCORING_TABLE, workflow.scoring_rows(self.tables))

    def _settings(self) -> dict:
        return (
            vars(self.design) | self.trainer.settings | {"forest": asdict(self.forest)}
        )

    def visit_model(self) -> None:
        model = self.trainer.visit_model(self.forest, self.design.first_fit)
        workflow.save_model(self.out, VISIT_MODEL, model, self._settings())

    def spend_model(self) -> None:
        visit_model = workflow.load_model(self.out, VISIT_MODEL)
        model = self.trainer.spend_model(
            visit_model, self.forest, self.design.spend_kind
        )
        workflow.save_model(self.out, SPEND_MODEL, model, self._settings())

    def predictions(self) -> None:
        out = self.out
        models = run_in_parallel(
            out.spark,
            *(partial(workflow.load_model, out, name) for name in MODELS.values()),
        )
        labelled_df = self.trainer.rows.withColumnRenamed("split", "role")
        input_df = union_all(
            [labelled_df, out.read(SCORING_TABLE).withColumn("role", lit("predict"))]
        )
        scored_df = workflow.with_predictions(input_df, *models).select(
            MEMBER_COL,
            WEEK_COL,
            "role",
            "trips_52w",
            "will_visit",
            "future_spend",
            "probability",
            "predicted_spend",
        )
        workflow.write_prediction_file(
            out, out.table(SCORES, scored_df).where("role = 'predict'")
        )

    def metric_history(self) -> None:
        test_df = self.out.read(SCORES).where("role = 'test'")
        wide_metrics = {
            "visit": metrics.classification_metrics(
                test_df, "will_visit", "probability"
            ),
            "spend": metrics.regression_metrics(
                test_df, "future_spend", "predicted_spend"
            ),
        }
        long_metrics = {
            model: melt(
                df,
                [],
                {name: col(name).cast("double") for name in df.columns},
                "metric",
            )
            for model, df in wide_metrics.items()
        }
        self.progress.record(METRIC_HISTORY, union_labelled("model", long_metrics))

    def feature_history(self) -> None:
        def read_top_features(name: str) -> enumerate:
            return enumerate(
                islice(
                    self.out.read_document(f"{name}/feature_importances").items(),
                    TOP_FEATURES,
                ),
                1,
            )

        rows = [
            (model, rank, *feature)
            for model, name in MODELS.items()
            for rank, feature in read_top_features(name)
        ]
        top_features = create_literal_table(
            self.out.spark,
            rows,
            "model string, rank int, feature string, importance double",
        )
        history = self.progress.record(FEATURE_HISTORY, top_features)
        self.out.table(
            FEATURE_REPORT, metrics.compare_features(history, self.progress.run_id)
        )


def propensity_end_to_end(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, **options
) -> DataFrame:
    """Run or resume retraining of the visit and spend models, and return their predictions for every row.

    `role` is `train` or `test` for labelled rows, and `predict` for all members at the as-of week. The weeks and seed
    come from `config`, and `options` accepts `RefreshDesign` fields. Test metrics and top features are added to the
    run history in the output directory.
    """
    design = RefreshDesign(**options)
    progress = Progress(
        Outputs(spark, config), "propensity", data_dir=data_dir, **vars(design)
    )
    run = ModelRefresh(Tables(spark, data_dir, config), progress, design)
    steps = (
        [run.training_table, run.scoring_table],
        [run.visit_model],
        [run.spend_model],
        [run.predictions],
        [run.metric_history, run.feature_history],
    )
    progress.in_order(*({stage.__name__: stage for stage in step} for step in steps))
    return run.out.read(SCORES)
