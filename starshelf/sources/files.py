"""Small-file utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def join(base_path: str, *parts: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def parquet_columns(df: DataFrame) -> list[str] | None:
    """Read column names from the first input file's Parquet footer without a Spark job, or None if it has no files."""
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    if not len(input_files):
        return None
    path = _hadoop_class(spark, "Path")(
        getattr(spark._jvm, "java.net.URI")(input_files[0])
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = reader.readFooter(_hadoop_conf(spark), path).getFileMetaData().getSchema()
    return [schema.getFieldName(i) for i in range(schema.getFieldCount())]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(
    spark: SparkSession, location: str, text: str, replace: bool = False
) -> None:
    """Write a small file atomically via a temp file and rename. Fail if it exists, unless ``replace`` is set."""
    file_system, path = _resolve_path(spark, location)
    temp_path = _hadoop_class(spark, "Path")(
        path.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    rename_modes = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_modes, 1)
    options[0] = rename_modes.OVERWRITE if replace else rename_modes.NONE
    context = _hadoop_class(spark, "FileContext").getFileContext(
        path.toUri(), file_system.getConf()
    )
    context.rename(temp_path, path, options)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    file_system, path = _resolve_path(spark, location)
    file_system.mkdirs(path)


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on leaving its ``with`` block or at application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._file_system, self._path = _resolve_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> str:
        return self.location

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def _resolve_path(spark: SparkSession, location: str):
    path = _hadoop_class(spark, "Path")(str(location))
    file_system = path.getFileSystem(_hadoop_conf(spark))
    return file_system, file_system.makeQualified(path)


def _hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
