"""A fleet's input locations and the derived tables shared by most jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import inventory, mappings, oid_lists, planning
from fleetgauge.operators.gauges import (
    VALUE_COLUMNS,
    select_sample_columns,
    screen_polls,
    to_gauges,
)
from fleetgauge.operators.polls import Traffic, resolve_polls
from fleetgauge.operators.series import Series, extract_finite_values, supersede
from fleetgauge.scaling.lookup import Directory
from fleetgauge.scaling.scratch import Scope, current_scope, materialize, within
from fleetgauge.session import ALLOW_DUPLICATE_KEYS_SETTING
from fleetgauge.sources import filesystem, inputs


def _cached_table(compute: Callable) -> cached_property:
    """Compute a table lazily in the fleet's scope, so its materialized data outlives the batch that first uses it."""

    @wraps(compute)
    def wrapper(fleet: "Fleet"):
        with within(fleet.scope):
            return compute(fleet)

    return cached_property(wrapper)


@dataclass(frozen=True)
class Fleet:
    """Reads each input table from `data_dir/NAME.parquet`, unless `locations` overrides the path for NAME.

    OID lists, mappings and collector logs can be read from directories of raw text files instead.
    Tables are loaded lazily, so a job needs only its own inputs. Each device is polled for the first
    `max_oids` OIDs in its list, or all of them if None. Derived tables live as long as the `scope` in which the fleet
    was created.
    """

    spark: SparkSession
    data_dir: str
    locations: Mapping[str, str] = field(default_factory=dict)
    oid_folder: str | None = None
    mapping_folder: str | None = None
    log_folder: str | None = None
    max_oids: int | None = oid_lists.MAX_OIDS_PER_LIST
    scope: Scope = field(
        default_factory=current_scope, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        self.spark.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        if name == "oid_files" and self.oid_folder:
            return inputs.read_whole_files(self.spark, self.oid_folder, "list_id")
        if name == "mapping_files" and self.mapping_folder:
            return inputs.read_whole_files(
                self.spark, self.mapping_folder, "mapping_id"
            )
        if name == "collector_log" and self.log_folder:
            return inputs.read_log_files(self.spark, self.log_folder)
        return inputs.read_table(self.spark, name, self._location(name))

    def has_table(self, name: str) -> bool:
        """Return whether an input table exists in storage."""
        return filesystem.exists(self.spark, self._location(name))

    def _location(self, name: str) -> str:
        return self.locations.get(name, f"{self.data_dir}/{name}.parquet")

    @_cached_table
    def devices(self) -> DataFrame:
        """The effective inventory record for each target."""
        return inventory.devices(self.table("targets"))

    @_cached_table
    def timings(self) -> DataFrame:
        """Each device's interval, retries and timeout, materialized so a stream validates the inventory only once."""
        return Directory.store(
            self.devices.select("target", "interval_s", "retries", "timeout_ms"),
            "target",
        ).table

    @_cached_table
    def oids(self) -> DataFrame:
        """One row per line of each OID list, with its validation result."""
        return oid_lists.validate_lists(self.table("oid_files"), self.max_oids)

    @_cached_table
    def mapping_entries(self) -> DataFrame:
        """All mapping file entries, plus one row per invalid file."""
        return mappings.scan_entries(self.table("mapping_files"))

    @_cached_table
    def mapping(self) -> DataFrame:
        """The effective entry for each mapping file and OID."""
        return mappings.keep_first_entries(self.mapping_entries)

    @_cached_table
    def stored_mapping(self) -> DataFrame:
        """`mapping`, materialized so a stream parses the files only once."""
        return materialize(self.mapping)

    @_cached_table
    def plan(self) -> DataFrame:
        """The polling plan, with one row per device and position in its OID list."""
        return planning.expand_plan(self.devices, self.oids)

    @_cached_table
    def profiles(self) -> Directory:
        """Lookup table with one row per device, containing its planned series and their labels.

        Materialized on first use, so a stream parses the configuration only once.
        """
        return Directory.store(
            planning.build_device_profiles(self.devices, self.oids, self.mapping),
            "target",
        )

    @_cached_table
    def unnamed_profiles(self) -> Directory:
        """Variant of `profiles` for jobs that don't need labels. Requires no mapping files."""
        return Directory.store(
            planning.build_device_profiles(self.devices, self.oids), "target"
        )

    @_cached_table
    def gauges(self) -> DataFrame:
        """Gauge points built from the deduplicated samples."""
        return to_gauges(
            select_sample_columns(self.table("samples")),
            self.profiles,
            once_by="sample_id",
        )

    @_cached_table
    def readings(self) -> DataFrame:
        """The effective finite value per target, OID and timestamp. Filters on these columns are pushed down."""
        return supersede(extract_finite_values(self.table("samples")))

    @_cached_table
    def series(self) -> Series:
        """The same data as `readings`, organized for per-series processing."""
        return Series.from_samples(self.table("samples"))

    @_cached_table
    def traffic(self) -> Traffic:
        """The decoded packet capture, organized for matching requests to responses."""
        return Traffic.from_packets(self.table("packets"))

    @_cached_table
    def polls(self) -> DataFrame:
        """One row per poll (a request and its retries)."""
        return resolve_polls(self.traffic, self.devices)

    @_cached_table
    def screened_polls(self) -> DataFrame:
        """One row per poll, with its response value or the `reason` it produced no gauge."""
        return self.screen(self.traffic)

    def screen(self, traffic: Traffic) -> DataFrame:
        """Compute `screened_polls` for the given decoded `traffic`."""
        resolved_polls = resolve_polls(traffic, self.devices, ["oid", *VALUE_COLUMNS])
        return screen_polls(resolved_polls, self.unnamed_profiles, self.mapping)
