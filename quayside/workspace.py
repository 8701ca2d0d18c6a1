"""An isolated workspace for the outputs of a single run."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from quayside.scratch import get_scratch_root
from quayside.sinks.quarantine import Quarantine
from quayside.sinks.tables import Table, create_database


class Workspace:
    """A new catalog database and folder below ``spark.checkpoint.dir``, so that runs never meet.

    Results are read from it lazily, so it lasts as long as the catalog knows it: until the application ends,
    or, in a persistent catalog, until ``DROP DATABASE <name> CASCADE``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.database = f"quayside_{uuid.uuid4().hex}"
        self._folder = get_scratch_root(spark) / self.database
        create_database(spark, self.database, self._folder.uri)
        if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            self._folder.remove_on_exit()

    def table(self, name: str) -> Table:
        """Return a handle to a table in this workspace. The table does not exist until it is written."""
        return Table(self.spark, f"{self.database}.{name}")

    def quarantine(self, name: str = "rejected", strict: bool = False) -> Quarantine:
        """Return a quarantine backed by a table in this workspace."""
        return Quarantine(self.table(name), strict)

    def path(self, name: str) -> str:
        """Return a workspace path for files or a streaming checkpoint."""
        return (self._folder / "files" / name).uri

    def view(self, name: str, df: DataFrame) -> str:
        """Register ``df`` as a temporary view in this session and return the view name."""
        view_name = f"{self.database}_{name}"
        df.createOrReplaceTempView(view_name)
        return view_name
