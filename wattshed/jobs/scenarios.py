"""Run the full analysis under several scenarios to check that its recommendations hold in each."""

from collections.abc import Iterable, Mapping
from functools import partial
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.dataset import Dataset
from wattshed.errors import SettingsError
from wattshed.jobs.analysis import Analysis, build_report_inputs, run_reports
from wattshed.jobs.refresh import OutputPaths
from wattshed.jobs.warehouse import build_from_existing, build_from_dataset
from wattshed.operators.columns import union_all
from wattshed.reports.catalog import ReportInputs
from wattshed.reports.headlines import recommendation_metrics
from wattshed.session import run_concurrently
from wattshed.settings import Settings
from wattshed.sources.store import Store, Table

COMPARISON = Table("comparison", "csv", order=("area_id", "scenario"))

_RECOMMENDATION_METRICS = (
    "winter_evening_coverage",
    "summer_midday_coverage",
    "solar_peak_ratio",
    "share_stress",
    "share_stress_in_evening",
)


def read_scenarios(files: Iterable[Traversable]) -> dict[str, Settings]:
    """Read and validate settings files, naming each scenario after its file."""
    named_settings = [
        (file.name.removesuffix(".toml"), Settings.from_toml(file)) for file in files
    ]
    if not named_settings or len(dict(named_settings)) < len(named_settings):
        raise SettingsError(
            "scenarios need one settings file each, with different names"
        )
    return dict(named_settings)


def get_scenario_paths(root: str, name: str) -> OutputPaths:
    """Return the output paths for a scenario's export and settings."""
    return OutputPaths(f"{root}/scenarios/{name}")


def compare_scenarios(
    spark: SparkSession, input_dir: str, scenarios: Mapping[str, Settings], root: str
) -> DataFrame:
    """Build, analyse and export every scenario, then publish a comparison of their key metrics.

    `n_stress_shared` counts the stress timestamps that also occur in the first scenario. Scenarios
    that differ only in thresholds reuse the warehouse and views of the first in their group, and
    copy the reports that their thresholds do not affect. Days that overlap with the first scenario
    overall are not cleaned again.
    """
    base_by_build_key = {}
    base_by_scenario = {
        name: base_by_build_key.setdefault((settings.period, settings.time_zone), name)
        for name, settings in scenarios.items()
    }

    def get_build_args(name: str) -> tuple[str, Dataset]:
        return get_scenario_paths(root, name).warehouse, Dataset(
            spark, input_dir, scenarios[name]
        )

    first_name = next(iter(scenarios))
    first_warehouse = build_from_dataset(*get_build_args(first_name))

    def export_reports(
        name: str, inputs: ReportInputs, base_analysis: Analysis | None = None
    ) -> Analysis:
        output_path = get_scenario_paths(root, name).reports
        return run_reports(inputs, scenarios[name], output_path, beside=base_analysis)

    def run_base_scenario(name: str) -> tuple[ReportInputs, Analysis]:
        inputs = build_report_inputs(
            first_warehouse
            if name == first_name
            else build_from_existing(*get_build_args(name), first_warehouse)
        )
        return inputs, export_reports(name, inputs)

    base_results = run_concurrently(
        spark,
        {name: partial(run_base_scenario, name) for name in base_by_build_key.values()},
    )

    def evaluate_scenario(name: str) -> list[DataFrame]:
        inputs, analysis = base_results[base_by_scenario[name]]
        if name != base_by_scenario[name]:
            inputs = inputs.under(scenarios[name].thresholds)
            analysis = export_reports(name, inputs, base_analysis=analysis)
        reports = analysis.reports
        coverage_df = reports["coverage_overall"].select(
            "area_id", "n_qh", "mean_coverage"
        )
        recommendations_df = recommendation_metrics(reports).select(
            "area_id", *_RECOMMENDATION_METRICS
        )
        stress_df = inputs.flagged.filter("is_stress").select(*AREA_TIMESTAMP_KEY)
        results = coverage_df.join(recommendations_df, "area_id"), stress_df
        return [df.withColumn("scenario", lit(name)) for df in results]

    scenario_results = run_concurrently(
        spark, {name: partial(evaluate_scenario, name) for name in scenarios}
    )
    metric_dfs, stress_dfs = zip(*scenario_results.values())
    first_stress_df = stress_dfs[0].withColumnRenamed("scenario", "first")
    stress_counts_df = (
        union_all(stress_dfs)
        .join(first_stress_df, list(AREA_TIMESTAMP_KEY), "left")
        .groupBy("scenario", "area_id")
        .agg(count("*").alias("n_stress"), count("first").alias("n_stress_shared"))
    )
    comparison_df = union_all(metric_dfs).join(
        stress_counts_df, ["scenario", "area_id"], "left"
    )
    store = Store(spark, f"{root}/comparison")
    return store.publish(
        COMPARISON, comparison_df.fillna(0, ["n_stress", "n_stress_shared"])
    )
