"""Java helpers for the few operations that must run in the executor JVM and are not available in Spark SQL.

Python workers cannot access the session's Hadoop file systems, including their mounts and credentials.
The Java sources in this package are compiled on first use by Janino, which ships with Spark, so they
need no build step. Janino only supports plain Java, without generics or lambdas.
"""

import uuid
import zipfile
from functools import cache
from importlib import resources
from pathlib import Path
from threading import Lock

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_COMPILE_LOCK = Lock()


def create_java_object(spark: SparkSession, name: str):
    """Instantiate the class defined in `<name>.java`, first ensuring that it is distributed to the executors."""
    with _COMPILE_LOCK:
        return _compile_and_distribute_class(spark.sparkContext, name).newInstance()


def get_file_tasks(spark: SparkSession):
    """Return a `FileTasks` instance that uses the session's current Hadoop configuration."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    serializable_conf = getattr(
        spark._jvm, "org.apache.spark.util.SerializableConfiguration"
    )(hadoop_conf)
    return create_java_object(spark, "FileTasks").using(
        spark._jsc.broadcast(serializable_conf)
    )


def to_java_schema(spark: SparkSession, schema: StructType | str):
    """Convert a `StructType` or DDL string to a JVM schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark._jsparkSession.parseDataType(struct_type.json())


@cache
def _compile_and_distribute_class(context: SparkContext, name: str):
    compiler = getattr(context._jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.cook(
        resources.files(__name__).joinpath(f"{name}.java").read_text(encoding="utf-8")
    )
    # Spark serves the JAR from the application's SparkFiles directory, including to executors that start later.
    jar_path = Path(SparkFiles.getRootDirectory(), f"rollbook-{uuid.uuid4().hex}.jar")
    with zipfile.ZipFile(jar_path, "x") as archive:
        for class_name, bytecode in compiler.getBytecodes().items():
            archive.writestr(class_name.replace(".", "/") + ".class", bytes(bytecode))
    context._jsc.addJar(jar_path.as_uri())
    return compiler.getClassLoader().loadClass(f"rollbook.{name}")
