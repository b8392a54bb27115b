"""Fixtures for inspecting how a job partitions and shuffles its data."""

import re

import pytest


class PlanRecorder(list):
    """Query plans of every DataFrame that a test writes or passes to ``note``."""

    def note(self, df) -> None:
        execution = df._jdf.queryExecution()
        self.append(
            df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
        )

    def shuffles(self) -> list[tuple[set[str], set[str], int]]:
        """Return the input columns, partition keys and partition count of each hash shuffle."""
        pattern = (
            r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\((.*), (\d+)\),"
        )
        matches = re.findall(pattern, "".join(self))
        return [
            (_names(columns), _names(keys), int(count))
            for columns, keys, count in matches
        ]


def _names(columns: str) -> set[str]:
    return set(re.findall(r"(\w+)#", columns))


@pytest.fixture
def plans(spark, monkeypatch) -> PlanRecorder:
    recorder = PlanRecorder()
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: recorder.note(df) or get_writer(df))
    )
    return recorder


@pytest.fixture
def few_rows_per_task(configure):
    configure("spark.gradeloom.taskRows", 30)
