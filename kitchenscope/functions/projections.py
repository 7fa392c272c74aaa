"""Inverse map projections as column expressions. Datum shifts are not supported.

The formulas follow Snyder, "Map Projections: A Working Manual" (1987), and the series in the
third flattening follow Karney, "Transverse Mercator with an accuracy of a few nanometers"
(2011).

A coordinate reference system (CRS) is represented by a projection method and a list of constants.
The constants may come from a column, so one expression per method can reproject a table that
mixes any number of CRSs.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.functions.columns import sum_columns
from kitchenscope.functions.geometry import point

# Metres per linear unit: metre, international foot and US survey foot (used by state planes).
UNITS = {"m": 1.0, "ft": 0.3048, "us-ft": 1200 / 3937}

# Semi-major axis in metres and inverse flattening, keyed by ellipsoid or datum name.
ELLIPSOIDS = {
    "GRS80": (6378137.0, 298.257222101),
    "NAD83": (6378137.0, 298.257222101),
    "WGS84": (6378137.0, 298.257223563),
}

_LONG_ISLAND_PROJ = (
    f"+proj=lcc +lat_1={40 + 40 / 60} +lat_2={41 + 2 / 60} +lat_0={40 + 10 / 60} "
    "+lon_0=-74 +x_0=300000"
)

# PROJ strings by EPSG code: geographic, Web Mercator, the Long Island state plane and UTM zones.
EPSG_SYSTEMS = {
    **dict.fromkeys((4258, 4269, 4326), "+proj=longlat"),
    3857: "+proj=webmerc",
    **dict.fromkeys((6538, 32118), _LONG_ISLAND_PROJ),
    **dict.fromkeys((2263, 6539), f"{_LONG_ISLAND_PROJ} +units=us-ft"),
    **{25800 + zone: f"+proj=utm +zone={zone}" for zone in range(28, 38)},
    **{26900 + zone: f"+proj=utm +zone={zone}" for zone in range(1, 24)},
    **{32600 + zone: f"+proj=utm +zone={zone} +ellps=WGS84" for zone in range(1, 61)},
    **{
        32700 + zone: f"+proj=utm +zone={zone} +ellps=WGS84 +south"
        for zone in range(1, 61)
    },
}

_HARMONICS = (2, 4, 6, 8)

# Row j holds the multipliers of n, n^2, n^3 and n^4 in the coefficient of sin(2j * angle).
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)
_GEODETIC_TO_RECTIFYING = (
    (-3 / 2, 0, 9 / 16, 0),
    (0, 15 / 16, 0, -15 / 32),
    (0, 0, -35 / 48, 0),
    (0, 0, 0, 315 / 512),
)
_RECTIFYING_TO_CONFORMAL = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (0, -1 / 48, -1 / 15, 437 / 1440),
    (0, 0, -17 / 480, 37 / 840),
    (0, 0, 0, -4397 / 161280),
)


@dataclass(frozen=True, kw_only=True)
class Projection:
    """Base class for projections. Angles are in degrees and the false origin is in metres."""

    origin_latitude: float = 0.0
    origin_longitude: float = 0.0
    false_easting: float = 0.0
    false_northing: float = 0.0
    scale: float = 1.0
    unit: float = UNITS["m"]
    ellipsoid: tuple[float, float] = ELLIPSOIDS["GRS80"]

    def constants(self) -> list[float]:
        """Return the projection constants in the order `convert` expects."""
        common_params = (
            self.unit,
            self.false_easting,
            self.false_northing,
            self.ellipsoid[0] * self.scale,
        )
        return [*common_params, self.origin_longitude, *self._own_constants()]

    def to_degrees(self, vertex: Column) -> Column:
        """Convert a vertex from easting/northing to longitude/latitude."""
        return self.convert(vertex, F.lit([float(value) for value in self.constants()]))

    @classmethod
    def convert(cls, vertex: Column, constants: Column) -> Column:
        """Convert a vertex like `to_degrees`, reading the CRS `constants` from an array column."""
        params = (constants[i] for i in count())
        unit, false_easting, false_northing, radius, origin_longitude = islice(
            params, 5
        )
        x = (vertex.x * unit - false_easting) / radius
        y = (vertex.y * unit - false_northing) / radius
        longitude_offset, latitude = cls._invert(x, y, params)
        return point(
            F.degrees(longitude_offset) + origin_longitude, F.degrees(latitude)
        )

    def _own_constants(self) -> list[float]:
        return []

    @staticmethod
    def _invert(
        x: Column, y: Column, params: Iterator[Column]
    ) -> tuple[Column, Column]:
        """Convert x/y in semi-major axis units to longitude offset and latitude in radians."""
        raise NotImplementedError

    @property
    def _third_flattening(self) -> float:
        return 1 / (2 * self.ellipsoid[1] - 1)

    def _weights(self, series: Sequence[Sequence[float]]) -> list[float]:
        n = self._third_flattening
        return [
            sum(factor * n**power for power, factor in enumerate(row, 1))
            for row in series
        ]


def _conformal_to_geodetic(conformal_lat: Column, weights: Iterator[Column]) -> Column:
    return conformal_lat + sum_columns(
        F.sin(conformal_lat * k) * w for k, w in zip(_HARMONICS, weights)
    )


@dataclass(frozen=True, kw_only=True)
class LambertConic(Projection):
    """Lambert conformal conic projection with two standard parallels, which may be equal."""

    parallels: tuple[float, float]

    def _parallel(self, latitude: float) -> tuple[float, float]:
        """Return the radius and isometric latitude of a parallel."""
        eccentricity = (
            2 * math.sqrt(self._third_flattening) / (1 + self._third_flattening)
        )
        phi = math.radians(latitude)
        e_sin_phi = eccentricity * math.sin(phi)
        isometric_lat = math.asinh(math.tan(phi)) - eccentricity * math.atanh(e_sin_phi)
        return math.cos(phi) / math.sqrt(1 - e_sin_phi**2), isometric_lat

    def _own_constants(self) -> list[float]:
        if sum(self.parallels) == 0:
            raise InputError("standard parallels that mirror each other define no cone")
        (radius1, isometric_lat1), (radius2, isometric_lat2) = map(
            self._parallel, self.parallels
        )
        if isometric_lat1 == isometric_lat2:
            cone_constant = math.sin(math.radians(self.parallels[0]))
        else:
            cone_constant = math.log(radius1 / radius2) / (
                isometric_lat2 - isometric_lat1
            )
        rho0 = (
            radius1
            / cone_constant
            * math.exp(
                cone_constant
                * (isometric_lat1 - self._parallel(self.origin_latitude)[1])
            )
        )
        return [
            radius1,
            isometric_lat1,
            cone_constant,
            rho0,
            *self._weights(_CONFORMAL_TO_GEODETIC),
        ]

    @staticmethod
    def _invert(
        x: Column, y: Column, params: Iterator[Column]
    ) -> tuple[Column, Column]:
        radius1, isometric_lat1, cone_constant, rho0 = islice(params, 4)
        dx = x * cone_constant
        dy = (rho0 - y) * cone_constant
        isometric_lat = (
            isometric_lat1 - F.log(F.hypot(dx, dy) / radius1) / cone_constant
        )
        return F.atan2(dx, dy) / cone_constant, _conformal_to_geodetic(
            F.atan(F.sinh(isometric_lat)), params
        )


@dataclass(frozen=True, kw_only=True)
class TransverseMercator(Projection):
    """Transverse Mercator projection, used by UTM zones and most north-south state planes."""

    def _own_constants(self) -> list[float]:
        n = self._third_flattening
        rectifying_radius = (1 + n**2 / 4 + n**4 / 64) / (1 + n)
        origin_lat = math.radians(self.origin_latitude)
        terms = zip(_HARMONICS, self._weights(_GEODETIC_TO_RECTIFYING))
        origin_lat += sum(w * math.sin(k * origin_lat) for k, w in terms)
        weights = self._weights(_RECTIFYING_TO_CONFORMAL) + self._weights(
            _CONFORMAL_TO_GEODETIC
        )
        return [rectifying_radius, origin_lat, *weights]

    @staticmethod
    def _invert(
        x: Column, y: Column, params: Iterator[Column]
    ) -> tuple[Column, Column]:
        rectifying_radius, origin_lat = islice(params, 2)
        xi = y / rectifying_radius + origin_lat
        eta = x / rectifying_radius
        terms = list(zip(_HARMONICS, params))
        xi_prime = xi + sum_columns(
            F.sin(xi * k) * F.cosh(eta * k) * w for k, w in terms
        )
        eta_prime = eta + sum_columns(
            F.cos(xi * k) * F.sinh(eta * k) * w for k, w in terms
        )
        return F.atan2(F.sinh(eta_prime), F.cos(xi_prime)), _conformal_to_geodetic(
            F.asin(F.sin(xi_prime) / F.cosh(eta_prime)), params
        )


@dataclass(frozen=True, kw_only=True)
class WebMercator(Projection):
    """Spherical Mercator projection, used by web map tiles."""

    @staticmethod
    def _invert(
        x: Column, y: Column, params: Iterator[Column]
    ) -> tuple[Column, Column]:
        return x, F.atan(F.sinh(y))


PROJECTION_TYPES = (LambertConic, TransverseMercator, WebMercator)


def parse_projection(crs: str) -> Projection | None:
    """Parse an EPSG code or PROJ string into a projection; return None for a geographic CRS."""
    crs = crs.strip()
    if crs.endswith("CRS84"):
        return None
    epsg_match = re.search(r"(?i)EPSG\b.*\b(\d+)$", crs)
    proj_string = EPSG_SYSTEMS.get(int(epsg_match[1]), "") if epsg_match else crs
    try:
        return _build_projection(
            dict(re.findall(r"(?<!\S)\+(\w+)=?(\S*)", proj_string))
        )
    except (KeyError, ValueError) as error:
        raise InputError(
            f"unsupported coordinate system {crs!r}; give a known EPSG code, or a PROJ string "
            "for longlat, lcc, tmerc, utm or webmerc on GRS80 or WGS84"
        ) from error


def _build_projection(params: dict[str, str]) -> Projection | None:
    method = params["proj"]
    ellipsoid = ELLIPSOIDS[params.get("datum", params.get("ellps", "GRS80"))]
    datum_shift = map(float, params.get("towgs84", "0").split(","))
    if any(datum_shift) or params.keys() & {"a", "R", "axis", "pm", "nadgrids"}:
        raise ValueError(
            "the system needs a datum shift or another figure of the earth"
        )
    if method == "longlat":
        return None
    if method == "utm":
        central_meridian = 6 * int(params["zone"]) - 183
        is_south = "south" in params
        method = "tmerc"
        params = {
            **params,
            "lon_0": central_meridian,
            "k_0": 0.9996,
            "x_0": 5e5,
            "y_0": 1e7 * is_south,
        }
    common_kwargs = {
        "origin_latitude": float(params.get("lat_0", 0)),
        "origin_longitude": float(params.get("lon_0", 0)),
        "false_easting": float(params.get("x_0", 0)),
        "false_northing": float(params.get("y_0", 0)),
        "scale": float(params.get("k_0", params.get("k", 1))),
        "unit": float(params.get("to_meter", UNITS[params.get("units", "m")])),
        "ellipsoid": ellipsoid,
    }
    if method == "lcc":
        lat_1 = float(params["lat_1"])
        return LambertConic(
            parallels=(lat_1, float(params.get("lat_2", lat_1))), **common_kwargs
        )
    return {"tmerc": TransverseMercator, "webmerc": WebMercator}[method](
        **common_kwargs
    )
