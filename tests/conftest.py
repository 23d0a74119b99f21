"""Fixtures shared by all tests."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import SparkSession

from fillrate.jobs import training
from fillrate.jobs.workspace import Workspace
from fillrate.settings import LENIENT_SETTINGS
from fillrate.sources.tables import DataFolder
from tests.awkward_tables import write_edge_case_tables
from tests.builders import TableBuilder

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Yield a session in a time zone far from UTC, since results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", SHORT_JOB_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def build(spark):
    return TableBuilder(spark)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return DataFolder(spark, sample_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def training_run(spark, sample, tmp_path_factory):
    """Train once with the default model settings and return the workspace and training report."""
    training_workspace = Workspace(spark, str(tmp_path_factory.mktemp("trained")))
    return training_workspace, training.train(
        sample.sources, training_workspace, LENIENT_SETTINGS
    )


@pytest.fixture
def trained(workspace, training_run):
    """Return a per-test copy of the ``training_run`` workspace."""
    shutil.copytree(training_run[0].root, workspace.root)
    return workspace
