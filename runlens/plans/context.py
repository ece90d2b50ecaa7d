"""The monitoring model over one input folder, built lazily and at most once per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from runlens.plans import model
from runlens.sources.tables import Inputs


class Model:
    """The monitoring model over one input folder, built lazily and at most once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.inputs = Inputs(spark, folder)

    @cached_property
    def clean_runs(self) -> DataFrame:
        return model.ingest_run_log(self.inputs.bot_runs)

    @cached_property
    def staged(self) -> DataFrame:
        i = self.inputs
        return model.stage_runs(self.clean_runs, i.client_aliases, i.tax_registry)

    @cached_property
    def dim_clients(self) -> DataFrame:
        return model.build_dim_clients(self.inputs.survey_clients)

    @cached_property
    def requirements(self) -> DataFrame:
        return model.build_dim_requirements(self.inputs.survey_usage, self.inputs.survey_clients)

    @cached_property
    def fact(self) -> DataFrame:
        return model.build_fact_runs(self.staged, self.inputs.process_rules, self.dim_clients)

    @cached_property
    def dim_tools(self) -> DataFrame:
        return model.build_dim_tools(self.requirements, self.fact)

    @cached_property
    def dim_staff(self) -> DataFrame:
        return model.build_dim_staff(self.inputs.staff_roster)

    @cached_property
    def periods(self) -> list[tuple[int, int]]:
        return model.observed_periods(model.run_months(self.clean_runs))

    @cached_property
    def expected(self) -> DataFrame:
        return model.build_fact_expected(self.requirements, self.fact, self.periods)


class ExtractModel(Model):
    """The same model over runs extracted from the monitoring database, whose times are timestamps."""

    def __init__(self, spark: SparkSession, folder: str, runs: DataFrame, inputs: Inputs | None = None):
        super().__init__(spark, folder)
        self.runs = runs
        self.inputs = inputs or self.inputs

    @cached_property
    def clean_runs(self) -> DataFrame:
        return model.clean_extract(self.runs)

    @cached_property
    def staged(self) -> DataFrame:
        i = self.inputs
        return model.stage_runs(self.clean_runs, i.client_aliases, i.tax_registry, parse_times=False)

    @cached_property
    def periods(self) -> list[tuple[int, int]]:
        return model.observed_periods(model.add_times(self.clean_runs, parse=False))
