"""Small numbered marker files that track job progress. Reading or writing one does not trigger a Spark job."""

import sys
from dataclasses import dataclass

from pyspark.sql import SparkSession

from marquee.runtime import filesystem

# Divisors that shard markers into nested directories by number, to keep directory listings small.
_LEVELS = (10_000, 100, 1)


@dataclass(frozen=True)
class MarkerStore:
    """A directory of write-once text files, keyed by number."""

    spark: SparkSession
    folder: str

    def _path(self, number: int) -> str:
        return "/".join([self.folder, *(str(number // divisor) for divisor in _LEVELS)])

    def __contains__(self, number: int) -> bool:
        return filesystem.exists(self.spark, self._path(number))

    def __getitem__(self, number: int) -> str:
        return filesystem.read_file(self.spark, self._path(number))

    def add(self, number: int, text: str = "") -> None:
        """Write a marker atomically. Fails if it already exists."""
        filesystem.write_file_atomically(self.spark, self._path(number), text)

    def highest(self, at_most: int | None = None) -> int | None:
        """Return the highest marker number, up to ``at_most`` if given, or ``None`` if there is none."""

        def find_highest(folder: str, divisors: tuple[int, ...]) -> int | None:
            numbers = [
                int(name)
                for name in filesystem.names_in(self.spark, folder)
                if name.lstrip("-").isdigit()
            ]
            for number in sorted(
                (number for number in numbers if number <= upper_bound // divisors[0]),
                reverse=True,
            ):
                result = (
                    find_highest(f"{folder}/{number}", divisors[1:])
                    if divisors[1:]
                    else number
                )
                if result is not None:
                    return result
            return None

        upper_bound = sys.maxsize if at_most is None else at_most
        return find_highest(self.folder, _LEVELS)
