"""A run: one data folder, one ``as_of`` and the stored tables built from them.

Single raw tables may live in other stores than the folder; see :func:`~stallwise.sources.tables.table_sources`.

Jobs share the expensive derived tables (current rentals, the ledger, rental
facts).  Each is written to the shared storage folder with a fingerprint of the
files it was built from.  Later jobs, also those of other Spark applications, read the
stored copy for as long as these files and the library stay the same, so no job
recomputes the ledger and every lineage starts at a stored table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import threading
from collections.abc import Callable
from functools import cache
from importlib import resources
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.time import DEFAULT_AS_OF, HOME_TZ
from stallwise.sources.store import files_digest, newest, read_folders, table_location, version_path, write_table
from stallwise.sources.tables import Source, read_table, table_sources

AS_OF_CONF = "spark.stallwise.asOf"
HOME_TZ_CONF = "spark.stallwise.homeZone"

_RUNS: dict[tuple, "Run"] = {}
_LOCK = threading.Lock()


@cache
def code_digest() -> str:
    """Digest of the code that derives tables, so that no release reads what another one built."""
    digest = hashlib.sha256()
    for package in ("functions", "operators", "plans", "sources"):
        for file in sorted(resources.files(f"stallwise.{package}").iterdir(), key=lambda f: f.name):
            if file.name.endswith(".py"):
                digest.update(file.name.encode() + file.read_bytes())
    return digest.hexdigest()[:16]


class Run:
    """Inputs and stored results of one run over a data folder."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 home_tz: str = HOME_TZ, sources: dict[str, Source] | None = None):
        self.spark = spark
        self.sources = sources or table_sources(spark, root)
        self.root = root
        self.as_of = as_of
        self.home_tz = home_tz
        self._raw: dict[str, DataFrame] = {}
        self._digests: dict[str, str] = {}
        self._stored: dict[str, DataFrame] = {}
        self._reuse = True
        self._locks: dict[str, threading.RLock] = {}

    @classmethod
    def of(cls, spark: SparkSession, root: str, as_of: dt.datetime | None = None,
           home_tz: str | None = None) -> "Run":
        """The run of this application for ``root`` and ``as_of``, made on first use.

        Unless given, run time (UTC) and home zone come from the session's
        settings, so every job can be run for any time.
        """
        if as_of is None:
            as_of = dt.datetime.fromisoformat(spark.conf.get(AS_OF_CONF, DEFAULT_AS_OF.isoformat()))
        home_tz = home_tz or spark.conf.get(HOME_TZ_CONF, HOME_TZ)
        sources = table_sources(spark, root)
        key = (spark.conf.get("spark.app.id", None) or id(spark), root.rstrip("/"), as_of, home_tz,
               tuple(sources.values()))
        with _LOCK:
            run = _RUNS.get(key)
            if run is None:
                run = _RUNS[key] = cls(spark, root, as_of, home_tz, sources)
            return run

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.root, name, self.sources[name])
        return self._raw[name]

    def inputs(self, *names: str) -> str:
        """Fingerprint of the files of raw tables; they are listed once until :meth:`forget`."""
        for name in names:
            if name not in self._digests:
                self._digests[name] = files_digest(self.spark, self.sources[name].path)
        return " ".join(f"{name}:{self._digests[name]}" for name in sorted(names))

    def _fingerprint(self, df: DataFrame) -> str:
        """What ``df`` is computed from: raw tables by the state of their files, stored ones by name, since they never change."""
        # File names come back as whole addresses, whatever form a source's path has.
        places = {name: re.escape(re.sub(r"^\w+:/+|^[./]+", "", source.path)) for name, source in self.sources.items()}
        raw = re.compile("|".join(f"/(?P<{name}>{place})(?:/|$)" for name, place in places.items()))
        names, files = set(), []
        for file in df.inputFiles():
            found = raw.search(unquote(file))
            names.add(found.lastgroup) if found else files.append(file)
        parts = [code_digest(), self.inputs(*names), *sorted(files)]
        return hashlib.sha256("\n".join(parts).encode()).hexdigest()

    def _lock(self, name: str) -> threading.RLock:
        """One lock a table: threads that ask for the same one wait for each other, different ones are built side by side."""
        return self._locks.setdefault(name, threading.RLock())

    def stored(self, name: str, build: Callable[[], DataFrame],
               partition_by: list[str] | None = None, refresh: bool = False,
               spread_by: list[str] | None = None) -> DataFrame:
        """The stored table ``name``: as an earlier run left it if nothing it is built from has changed, else built and written.

        The table lives at one place for its data folder and run time; ``refresh`` rebuilds it at once.
        """
        with self._lock(name):
            if refresh or name not in self._stored:
                df, place = build(), self._place(name)
                inputs = self._fingerprint(df)
                version, built_from = newest(self.spark, place)
                if self._reuse and not refresh and built_from == inputs:
                    self._stored[name] = read_folders(self.spark, df.schema, version_path(place, version))
                else:
                    self._stored[name] = write_table(df, place, partition_by, spread_by, inputs)
            return self._stored[name]

    def kept(self, name: str, bring_up_to_date: Callable[[bool], DataFrame]) -> DataFrame:
        """A table that looks after its own storage, brought up to date on first use; the argument says whether to rebuild it whole."""
        with self._lock(name):
            if name not in self._stored:
                self._stored[name] = bring_up_to_date(not self._reuse)
            return self._stored[name]

    def is_stored(self, name: str) -> bool:
        return name in self._stored

    def forget(self) -> None:
        """Read raw tables anew and rebuild each stored table when it is next asked for, whether its inputs changed or not."""
        self._raw.clear()
        self._digests.clear()
        self._stored.clear()
        self._reuse = False

    def _place(self, name: str) -> str:
        return table_location(self.spark, name, *self._scope(), self.as_of, self.home_tz)

    def location(self, name: str) -> str:
        """Where a job keeps its progress over this data folder, whatever the run time."""
        return table_location(self.spark, name, *self._scope())

    def _scope(self) -> list[str]:
        """The data folder, and the tables that lie elsewhere."""
        root = self.root.rstrip("/")
        return [root, *(f"{name} {s.format} {s.path}" for name, s in self.sources.items() if s != Source(f"{root}/{name}.parquet"))]
