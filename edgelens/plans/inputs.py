"""Loading the input tables of a folder, with the deployment's parameters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from edgelens.config import LOCAL_TZ
from edgelens.operators.iprange import GeoIndex, build_geo_index, ip_range_dimension, parse_ip_ranges
from edgelens.operators.labels import location_labels
from edgelens.operators.owners import owner_dimension
from edgelens.sources import table_path
from edgelens.sources.archive import read_archive
from edgelens.sources.dimensions import load_owners, read_ip_ranges, read_vocabulary
from edgelens.sources.logs import read_log_records

# Carrier text the current IP vendor writes for "no data".  The classic
# vendor file used " CZ88.NET" instead (see config).
VENDOR_PLACEHOLDER = " IPDB.EXAMPLE"

# Day the scheduled backfill rebuilds unless told otherwise.
BACKFILL_DAY = "20250619"

# Text the range search looks for unless told otherwise.
RANGE_SEARCH_TEXT = "星联"

# The single fixed index the bandwidth documents are appended to.
BANDWIDTH_INDEX = "edge-bandwidth"

# Geo indexes already built in this application, by the files they were built
# from.  The IP ranges and the vocabularies change rarely, and rebuilding the
# index for every job of a session would repeat the same small-table work.
_GEO_INDEXES: dict[tuple, GeoIndex] = {}


class Inputs:
    """Readers for the tables of one folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tz: str = LOCAL_TZ,
        archive: str | None = None,
        archive_format: str = "parquet",
    ):
        """``archive`` is the archive to rebuild days from, by default the folder's own table."""
        self.spark = spark
        self.archive = archive
        self.archive_format = archive_format
        self.folder = folder
        self.tz = tz

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def records(self) -> DataFrame:
        return read_log_records(self.spark, self.path("log_envelopes"))

    def archive_day(self, day: str | None) -> DataFrame:
        """Archived lines of ``day``, or of every day."""
        return read_archive(self.spark, self.archive or self.path("archive_lines"), day, self.archive_format)

    def owners(self) -> DataFrame:
        return load_owners(self.spark, self.path("domain_owners"))

    def owner_dim(self) -> DataFrame:
        return owner_dimension(self.owners())

    def raw_ranges(self) -> DataFrame:
        return read_ip_ranges(self.spark, self.path("ip_ranges"))

    def range_dim(self, placeholder: str = VENDOR_PLACEHOLDER) -> DataFrame:
        """The range dimension with overlap flags; fails if it has no usable row."""
        raw = self.raw_ranges()
        if parse_ip_ranges(raw, placeholder, distinct=False).limit(1).count() == 0:
            raise ValueError("the IP range table is missing or has no usable rows")
        return ip_range_dimension(raw, placeholder)

    def parsed_ranges(self, placeholder: str = VENDOR_PLACEHOLDER) -> DataFrame:
        """Parsed distinct ranges, without the overlap scan."""
        return parse_ip_ranges(self.raw_ranges(), placeholder)

    def geo_index(
        self, labelled: bool = True, placeholder: str = VENDOR_PLACEHOLDER
    ) -> GeoIndex:
        """Materialised prefix index, with province and ISP when ``labelled``.

        Built again as soon as a file of the range table or of a vocabulary
        has changed.
        """
        key = (
            self.spark.sparkContext.applicationId,
            self._versions(["ip_ranges", "province_vocab", "isp_vocab"] if labelled else ["ip_ranges"]),
            placeholder,
        )
        if key not in _GEO_INDEXES:
            ranges = parse_ip_ranges(self.raw_ranges(), placeholder, distinct=False)
            if labelled:
                _GEO_INDEXES[key] = build_geo_index(ranges, self.province_vocab(), self.isp_vocab())
            else:
                _GEO_INDEXES[key] = build_geo_index(ranges)
        return _GEO_INDEXES[key]

    def _versions(self, names: list[str]) -> tuple:
        """Path, size and time of change of every file of the small tables ``names``."""
        of = "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
        files = reduce(DataFrame.union, (self.spark.read.parquet(self.path(name)).select(*of) for name in names))
        return tuple(sorted(tuple(row) for row in files.distinct().collect()))

    def province_vocab(self) -> DataFrame:
        return read_vocabulary(self.spark, self.path("province_vocab"))

    def isp_vocab(self) -> DataFrame:
        return read_vocabulary(self.spark, self.path("isp_vocab"))

    def labels(self, range_dim: DataFrame) -> DataFrame:
        return location_labels(range_dim, self.province_vocab(), self.isp_vocab())
