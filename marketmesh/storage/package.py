"""Distribute the library's source code to a cluster's Python workers."""

import io
import zipfile
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from marketmesh.storage.scratch import get_checkpoint_folder

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent.parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_file = get_checkpoint_folder(spark).publish_bytes(
        f"library-{uuid4().hex}.zip", buffer.getvalue()
    )
    zip_file.discard_on_exit()
    sc.addPyFile(zip_file.path)
    _contexts_with_package.add(sc)
