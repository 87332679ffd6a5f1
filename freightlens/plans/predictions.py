"""Jobs enriching stored predictions: routes, geometry, scenarios, risk and display."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import accuracy, geometry, routing, scorecards, scoring, uploads
from freightlens.plans import uploads as uploads_plans
from freightlens.sources import tables


def transshipment_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub ports and dwell hours of every predicted port pair and mode."""
    return routing.transshipment_routes(tables.predictions(spark, data_dir)).drop("hubs")


def shipment_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, implied speed, display units and CO2 per prediction."""
    return geometry.shipment_geometry(tables.predictions(spark, data_dir), tables.ports(spark, data_dir))


def great_circle_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """101-point great-circle map path per predicted port pair."""
    return geometry.great_circle_path(tables.predictions(spark, data_dir), tables.ports(spark, data_dir))


def port_coordinate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which used or listed port codes lack coordinates or sit near (0, 0)."""
    return geometry.port_coordinate_check(tables.predictions(spark, data_dir), tables.ports(spark, data_dir))


def vessel_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """First staged trip of every vessel with distance, speed and emissions."""
    return geometry.vessel_tracking(tables.staging(spark, data_dir), tables.ports(spark, data_dir))


def scenario_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base transit plus congestion, weather and transshipment delays per prediction."""
    s = scoring.with_scenario(tables.predictions(spark, data_dir))
    return s.select("prediction_id", *scoring.SCENARIO_COLUMNS)


def severity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion and weather severity labels of each prediction."""
    return scoring.severity_bands(tables.predictions(spark, data_dir))


def prediction_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request rules that the inputs of stored predictions break."""
    return uploads.prediction_violations(tables.predictions(spark, data_dir))


def route_path_via_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map path of every predicted route with transshipment, leg by leg through its hubs."""
    routes = routing.transshipment_routes(tables.predictions(spark, data_dir)).where("stops_count > 0")
    return geometry.path_via_hubs(routes, tables.ports(spark, data_dir))


def _profiles(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    # Four profiles read the labelled trips: materialise them once (reliable checkpoint).
    lab = uploads.labelled_trips(tables.uploads(spark, data_dir)).checkpoint(eager=True)
    return {
        "lane_profile": scorecards.lane_profile(lab),
        "destination_risk": scorecards.destination_risk(lab),
        "via_risk": scorecards.via_port_risk(lab),
        "scorecard": scorecards.carrier_scorecard(lab),
    }


def _risk_keys(predictions: DataFrame) -> DataFrame:
    keys = ["pol_code", "pod_code", "mode_of_transport", "carrier_scac_code"]
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return predictions.select(*keys).where(cond).distinct()


def shipment_risk_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score and confidence per predicted lane, mode and carrier."""
    return scoring.risk_confidence(_risk_keys(tables.predictions(spark, data_dir)), **_profiles(spark, data_dir))


def vs_mode_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction against the average transit of its mode."""
    avg = uploads.mode_average(uploads.labelled_trips(tables.uploads(spark, data_dir)))
    return scoring.vs_mode_average(tables.predictions(spark, data_dir), avg).drop("_diff")


def display_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transit, distance and emission texts and the live status of each prediction."""
    preds = tables.predictions(spark, data_dir)
    g = geometry.with_geometry(preds, tables.ports(spark, data_dir), "pol_code", "pod_code", F.col("predicted_hours"), F.upper(F.col("mode_of_transport")))
    return scoring.display_fields(g)


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = tables.predictions(spark, data_dir)
    ports = tables.ports(spark, data_dir)
    s = scoring.with_scenario(preds)
    g = geometry.with_coordinates(geometry.with_coordinates(s, ports, "pol_code", "origin"), ports, "pod_code", "dest")
    risk = scoring.risk_confidence(_risk_keys(preds), **_profiles(spark, data_dir)).drop("via_ports")
    return g.join(risk, ["pol_code", "pod_code", "mode_of_transport", "carrier_scac_code"], "left")


def enriched_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested enriched record per prediction: scenario, risk, coordinates and route details."""
    e = _enriched(spark, data_dir)
    points = scoring.hub_points(F.col("hubs"), scoring.hub_points_map(tables.ports(spark, data_dir)))
    return e.select("prediction_id", *scoring.enriched_record(e, points))


def explanation_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable explanation per prediction: model, route, hubs, scenario, mode comparison, severity, batch summary."""
    preds = tables.predictions(spark, data_dir)
    e = _enriched(spark, data_dir)
    avg = uploads.mode_average(uploads.labelled_trips(tables.uploads(spark, data_dir)))
    vs = scoring.vs_mode_average(preds, avg).select("prediction_id", "mode_average_hours", "pct_diff", "note")
    batch = accuracy.wape(accuracy.with_actuals(preds, tables.arrivals(spark, data_dir)), ["model_version"])
    e = e.join(vs, "prediction_id", "left").join(batch, "model_version", "left")
    return e.select("prediction_id", scoring.explanation(e).alias("explanation"))


def traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shipments are in each 5-degree cell of the globe, month by month, from their positions at noon."""
    return geometry.traffic_density(tables.staging(spark, data_dir), tables.ports(spark, data_dir))


# DuckDB SQL stating the expected result over the raw tables, used by the test suite.
_PORT_POINTS = """
pts AS (
  SELECT port_code, CASE WHEN lat IS NULL OR lon IS NULL THEN 0.0 ELSE lat END AS lat,
         CASE WHEN lat IS NULL OR lon IS NULL THEN 0.0 ELSE lon END AS lon
  FROM port_locations
)
"""

SHIPMENT_GEOMETRY_SQL = "WITH " + _PORT_POINTS + """
, g AS (
  SELECT p.prediction_id, upper(p.mode_of_transport) AS m, CAST(p.predicted_hours AS DOUBLE) AS h,
         coalesce(o.lat, 0.0) AS la1, coalesce(o.lon, 0.0) AS lo1, coalesce(d.lat, 0.0) AS la2, coalesce(d.lon, 0.0) AS lo2
  FROM prediction_results p
  LEFT JOIN pts o ON o.port_code = substr(p.pol_code, 1, 5)
  LEFT JOIN pts d ON d.port_code = substr(p.pod_code, 1, 5)
), k AS (
  SELECT *, CASE WHEN (la1 = 0 AND lo1 = 0) OR (la2 = 0 AND lo2 = 0) THEN 0.0 ELSE
    6371.0 * 2 * atan2(sqrt(pow(sin(radians(la2 - la1) / 2), 2) + cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(lo2 - lo1) / 2), 2)),
                       sqrt(1 - (pow(sin(radians(la2 - la1) / 2), 2) + cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(lo2 - lo1) / 2), 2)))) END AS km
  FROM g
), s AS (SELECT *, CASE WHEN h IS NULL OR h <= 0 THEN 0.0 ELSE km / h * 1.1 END AS kmh FROM k)
SELECT prediction_id, km AS distance_km, kmh AS speed_kmh,
       CASE WHEN m IN ('AIR', 'OCEAN', 'SEA') THEN round(km * 0.539957, 0) ELSE round(km, 0) END AS distance_value,
       CASE WHEN m IN ('AIR', 'OCEAN', 'SEA') THEN 'NM' ELSE 'km' END AS distance_unit,
       CASE WHEN m IN ('AIR', 'OCEAN', 'SEA') THEN round(kmh * 0.539957, 1) ELSE round(kmh, 1) END AS speed_value,
       CASE WHEN m IN ('AIR', 'OCEAN', 'SEA') THEN 'Knots' ELSE 'km/h' END AS speed_unit,
       km * CASE m WHEN 'AIR' THEN 500 WHEN 'ROAD' THEN 62 WHEN 'TRUCK' THEN 62 WHEN 'RAIL' THEN 22 WHEN 'OCEAN' THEN 8 WHEN 'SEA' THEN 8 ELSE 50 END
          * 10 / 1000 AS co2_kg
FROM s
"""

PORT_COORDINATE_CHECK_SQL = """
WITH used AS (SELECT pol_code AS code FROM prediction_results WHERE pol_code IS NOT NULL
              UNION SELECT pod_code FROM prediction_results WHERE pod_code IS NOT NULL),
codes AS (SELECT code FROM used UNION SELECT port_code FROM port_locations)
SELECT c.code, l.port_code IS NOT NULL AS listed,
       coalesce(l.lat IS NOT NULL AND l.lon IS NOT NULL, false) AS has_coordinates,
       coalesce(l.lat IS NOT NULL AND l.lon IS NOT NULL AND abs(l.lat) <= 1 AND abs(l.lon) <= 1, false) AS near_zero,
       u.code IS NOT NULL AS used
FROM codes c LEFT JOIN port_locations l ON l.port_code = c.code LEFT JOIN used u ON u.code = c.code
"""

SEVERITY_BANDS_SQL = """
SELECT prediction_id, CAST(congestion_level AS INTEGER) AS congestion_level,
       CASE WHEN congestion_level IS NULL THEN NULL WHEN congestion_level <= 20 THEN 'Normal' WHEN congestion_level <= 50 THEN 'Moderate'
            WHEN congestion_level <= 80 THEN 'Heavy' ELSE 'Severe' END AS congestion_band,
       CAST(weather_severity AS INTEGER) AS weather_severity,
       CASE WHEN weather_severity IS NULL THEN NULL WHEN weather_severity <= 20 THEN 'Clear' WHEN weather_severity <= 50 THEN 'Minor'
            WHEN weather_severity <= 80 THEN 'Significant' ELSE 'Extreme' END AS weather_band
FROM prediction_results
"""

VS_MODE_AVERAGE_SQL = """
WITH lab AS (
  SELECT DISTINCT trip_id, pol_code, pod_code, mode_of_transport, carrier, trip_atd, actual_duration_hours
  FROM upload_rows WHERE actual_duration_hours > 0
), avg_mode AS (
  SELECT upper(trim(mode_of_transport)) AS mode, avg(actual_duration_hours) AS avg_hours
  FROM lab WHERE mode_of_transport IS NOT NULL AND trim(mode_of_transport) <> '' GROUP BY 1
), x AS (
  SELECT p.prediction_id, CAST(p.predicted_hours AS DOUBLE) AS ph, coalesce(a.avg_hours, CAST(p.predicted_hours AS DOUBLE)) AS av
  FROM prediction_results p LEFT JOIN avg_mode a ON a.mode = upper(trim(p.mode_of_transport))
), y AS (SELECT *, CASE WHEN av <= 0 THEN 0.0 ELSE round((ph - av) / av * 100, 1) END AS pct FROM x)
SELECT prediction_id, av AS mode_average_hours, pct AS pct_diff,
       CASE WHEN abs(pct) < 5 THEN 'consistent' WHEN ph - av < 0 THEN 'faster' ELSE 'slower' END AS note
FROM y
"""

VESSEL_TRACKING_SQL = "WITH " + _PORT_POINTS + """
, first AS (
  SELECT trim(vessel_imo) AS tracking_id, * FROM shipment_staging WHERE trim(vessel_imo) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(vessel_imo) ORDER BY source_file, file_row) = 1
), g AS (
  SELECT f.tracking_id, f.port_of_dep AS origin_code, f.port_of_arr AS dest_code, f.mode_of_transport AS mode,
         coalesce(o.lat, 0.0) AS origin_lat, coalesce(o.lon, 0.0) AS origin_lon, coalesce(d.lat, 0.0) AS dest_lat, coalesce(d.lon, 0.0) AS dest_lon,
         (epoch_us(coalesce(f.port_of_arrvl_act_dt, f.port_of_arrvl_est_dt)) - epoch_us(coalesce(f.port_of_dep_act_dt, f.port_of_dep_est_dt))) / 3600000000.0 AS duration_hours,
         upper(f.mode_of_transport) AS m
  FROM first f LEFT JOIN pts o ON o.port_code = substr(f.port_of_dep, 1, 5) LEFT JOIN pts d ON d.port_code = substr(f.port_of_arr, 1, 5)
), k AS (
  SELECT *, CASE WHEN (origin_lat = 0 AND origin_lon = 0) OR (dest_lat = 0 AND dest_lon = 0) THEN 0.0 ELSE
    6371.0 * 2 * atan2(sqrt(pow(sin(radians(dest_lat - origin_lat) / 2), 2) + cos(radians(origin_lat)) * cos(radians(dest_lat)) * pow(sin(radians(dest_lon - origin_lon) / 2), 2)),
                       sqrt(1 - (pow(sin(radians(dest_lat - origin_lat) / 2), 2) + cos(radians(origin_lat)) * cos(radians(dest_lat)) * pow(sin(radians(dest_lon - origin_lon) / 2), 2)))) END AS km
  FROM g
), s AS (SELECT *, CASE WHEN duration_hours IS NULL OR duration_hours <= 0 THEN 0.0 ELSE km / duration_hours * 1.1 END AS kmh FROM k)
SELECT tracking_id, origin_code, dest_code, mode, origin_lat, origin_lon, dest_lat, dest_lon, duration_hours, km AS distance_km, kmh AS speed_kmh,
       CASE WHEN m IN ('AIR', 'OCEAN', 'SEA') THEN round(km * 0.539957, 0) ELSE round(km, 0) END AS distance_value,
       CASE WHEN m IN ('AIR', 'OCEAN', 'SEA') THEN 'NM' ELSE 'km' END AS distance_unit,
       CASE WHEN m IN ('AIR', 'OCEAN', 'SEA') THEN round(kmh * 0.539957, 1) ELSE round(kmh, 1) END AS speed_value,
       CASE WHEN m IN ('AIR', 'OCEAN', 'SEA') THEN 'Knots' ELSE 'km/h' END AS speed_unit,
       km * CASE m WHEN 'AIR' THEN 500 WHEN 'ROAD' THEN 62 WHEN 'TRUCK' THEN 62 WHEN 'RAIL' THEN 22 WHEN 'OCEAN' THEN 8 WHEN 'SEA' THEN 8 ELSE 50 END
          * 10 / 1000 AS co2_kg
FROM s
"""

GREAT_CIRCLE_PATH_SQL = "WITH " + _PORT_POINTS + """
, pairs AS (SELECT DISTINCT pol_code, pod_code FROM prediction_results WHERE pol_code IS NOT NULL AND pod_code IS NOT NULL),
c AS (
  SELECT p.pol_code, p.pod_code, coalesce(o.lat, 0.0) AS la1, coalesce(o.lon, 0.0) AS lo1, coalesce(d.lat, 0.0) AS la2, coalesce(d.lon, 0.0) AS lo2
  FROM pairs p LEFT JOIN pts o ON o.port_code = substr(p.pol_code, 1, 5) LEFT JOIN pts d ON d.port_code = substr(p.pod_code, 1, 5)
), k AS (
  SELECT *, 2 * atan2(sqrt(pow(sin(radians(la2 - la1) / 2), 2) + cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(lo2 - lo1) / 2), 2)),
                      sqrt(1 - (pow(sin(radians(la2 - la1) / 2), 2) + cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(lo2 - lo1) / 2), 2)))) AS d
  FROM c WHERE NOT (la1 = 0 AND lo1 = 0) AND NOT (la2 = 0 AND lo2 = 0)
), pts2 AS (
  SELECT k.*, g.range AS point, g.range / 100.0 AS f FROM k CROSS JOIN range(101) g
), xyz AS (
  SELECT *, sin((1 - f) * d) / sin(d) AS a, sin(f * d) / sin(d) AS b FROM pts2 WHERE d <> 0
), p3 AS (
  SELECT pol_code, pod_code, point,
         a * cos(radians(la1)) * cos(radians(lo1)) + b * cos(radians(la2)) * cos(radians(lo2)) AS x,
         a * cos(radians(la1)) * sin(radians(lo1)) + b * cos(radians(la2)) * sin(radians(lo2)) AS y,
         a * sin(radians(la1)) + b * sin(radians(la2)) AS z
  FROM xyz
)
SELECT pol_code, pod_code, CAST(point AS INTEGER) AS point, degrees(atan2(z, sqrt(x * x + y * y))) AS lat, degrees(atan2(y, x)) AS lon FROM p3
UNION ALL
SELECT pol_code, pod_code, CAST(point AS INTEGER), la1, lo1 FROM pts2 WHERE d = 0
"""

_CONTINENT_SQL = """CASE WHEN {c} IS NULL OR length({c}) < 2 THEN 'UNKNOWN' ELSE CASE upper(substr({c}, 1, 2))
      WHEN 'US' THEN 'NA' WHEN 'CA' THEN 'NA' WHEN 'MX' THEN 'NA'
      WHEN 'CN' THEN 'AS' WHEN 'JP' THEN 'AS' WHEN 'IN' THEN 'AS' WHEN 'SG' THEN 'AS' WHEN 'KR' THEN 'AS'
      WHEN 'AE' THEN 'ME' WHEN 'SA' THEN 'ME'
      WHEN 'DE' THEN 'EU' WHEN 'NL' THEN 'EU' WHEN 'GB' THEN 'EU' WHEN 'FR' THEN 'EU' WHEN 'ES' THEN 'EU' WHEN 'IT' THEN 'EU'
      WHEN 'BR' THEN 'SA' WHEN 'AR' THEN 'SA' WHEN 'CL' THEN 'SA'
      WHEN 'AU' THEN 'OC' WHEN 'NZ' THEN 'OC'
      WHEN 'ZA' THEN 'AF' WHEN 'EG' THEN 'AF' WHEN 'NG' THEN 'AF' ELSE 'UNKNOWN' END END"""

_HUB_SQL = """CASE {region}
      WHEN 'AS' THEN ['SGSIN', 'CNHKG', 'KRPUS', 'MYPKG'][{idx} + 1]
      WHEN 'EU' THEN ['NLROT', 'BEANR', 'DEHAM', 'ESALG'][{idx} + 1]
      WHEN 'ME' THEN ['AEDXB', 'EGSUEZ', 'SAJED', 'OMSLL'][{idx} + 1]
      WHEN 'NA' THEN ['USLAX', 'USNYC', 'PABLB', 'CAMTR'][{idx} + 1] END"""

_ROUTES_CTE = """
k AS (SELECT DISTINCT pol_code, pod_code, mode_of_transport FROM prediction_results
      WHERE pol_code IS NOT NULL AND pod_code IS NOT NULL AND mode_of_transport IS NOT NULL),
c AS (SELECT *, upper(mode_of_transport) AS m, """ + _CONTINENT_SQL.format(c="pol_code") + " AS c1, " + _CONTINENT_SQL.format(c="pod_code") + """ AS c2,
             CAST(('0x' || substr(md5(pol_code || pod_code), 1, 8)) AS BIGINT) AS seed, length(pol_code || pod_code) AS n FROM k),
r AS (SELECT *,
        CASE c1 || '-' || c2 WHEN 'AS-EU' THEN ['ME'] WHEN 'AS-NA' THEN ['AS', 'NA'] WHEN 'EU-AS' THEN ['ME'] WHEN 'EU-NA' THEN ['EU']
             WHEN 'NA-AS' THEN ['NA'] WHEN 'NA-EU' THEN ['NA'] WHEN 'AS-AF' THEN ['AS', 'ME'] ELSE [c1] END AS regions,
        m IN ('OCEAN', 'AIR') AND c1 <> 'UNKNOWN' AND c2 <> 'UNKNOWN' AND c1 <> c2
          AND seed % 100 < CASE WHEN m = 'OCEAN' THEN 60 ELSE 30 END AS fires,
        CASE WHEN m = 'OCEAN' AND n % 3 = 0 THEN 2 ELSE 1 END AS stops
      FROM c),
h AS (SELECT *, CASE WHEN fires THEN list_filter([
          """ + _HUB_SQL.format(region="regions[(seed % len(regions)) + 1]", idx="(seed % 4)") + """,
          CASE WHEN stops = 2 THEN """ + _HUB_SQL.format(region="regions[((seed + 1) % len(regions)) + 1]", idx="((seed + 7) % 4)") + """ END
        ], lambda x: x IS NOT NULL) ELSE [] END AS hubs FROM r),
routes AS (
  SELECT pol_code, pod_code, mode_of_transport,
         CASE WHEN len(hubs) > 0 THEN array_to_string(hubs, '|') ELSE 'DIRECT' END AS via_ports,
         CAST(len(hubs) * CASE WHEN m = 'OCEAN' THEN 96 ELSE 18 END AS INTEGER) AS via_delay_hours,
         CAST(len(hubs) AS INTEGER) AS stops_count
  FROM h)
"""

TRANSSHIPMENT_ROUTES_SQL = "WITH " + _ROUTES_CTE + " SELECT * FROM routes"

SCENARIO_ETA_SQL = "WITH " + _ROUTES_CTE + """
, s AS (
  SELECT p.prediction_id, p.departure_date, CAST(p.predicted_hours AS DOUBLE) AS b,
         CAST(p.predicted_hours AS DOUBLE) * coalesce(CAST(p.congestion_level AS DOUBLE), 0) * 0.005 AS ch,
         CAST(p.predicted_hours AS DOUBLE) * coalesce(CAST(p.weather_severity AS DOUBLE), 0) * 0.003 AS wh,
         CAST(coalesce(r.via_delay_hours, 0) AS DOUBLE) AS th
  FROM prediction_results p LEFT JOIN routes r USING (pol_code, pod_code, mode_of_transport)
)
SELECT prediction_id, b AS base_hours, ch AS congestion_hours, wh AS weather_hours, th AS transshipment_hours,
       ch + wh + th AS total_delay, b + ch + wh + th AS final_hours, (b + ch + wh + th) / 24 AS final_days,
       CAST(departure_date AS TIMESTAMP) + to_microseconds(CAST(round((b + ch + wh + th) * 3600000000) AS BIGINT)) AS scenario_arrival
FROM s
"""

SHIPMENT_RISK_CONFIDENCE_SQL = uploads_plans.ROUTED_TRIPS_CTE + ", " + _ROUTES_CTE + """
, m AS (SELECT median(actual_duration_hours) AS m FROM lab),
lp AS (SELECT pol_code || '-' || pod_code AS lane, coalesce(stddev_samp(actual_duration_hours - baseline), 0) AS vol, count(*) AS volume
       FROM t GROUP BY 1),
dr AS (SELECT pod_code, 100.0 * count(*) FILTER (WHERE actual_duration_hours > 1.2 * baseline) / count(*) AS dest FROM t GROUP BY pod_code),
vp AS (SELECT port, 100.0 * count(*) FILTER (WHERE late) / count(*) AS via_risk FROM (
         SELECT pol_code AS port, actual_duration_hours > 1.2 * baseline AS late FROM t
         UNION ALL SELECT pod_code, actual_duration_hours > 1.2 * baseline FROM t WHERE pod_code <> pol_code) GROUP BY port),
card AS (SELECT carrier, avg(CASE WHEN actual_duration_hours <= 1.1 * m THEN 1.0 ELSE 0.0 END) AS ratio
         FROM lab, m WHERE carrier IS NOT NULL GROUP BY carrier),
mv AS (SELECT coalesce(max(vol), 50) AS mv FROM lp),
keys AS (SELECT DISTINCT pol_code, pod_code, mode_of_transport, carrier_scac_code FROM prediction_results
         WHERE pol_code IS NOT NULL AND pod_code IS NOT NULL AND mode_of_transport IS NOT NULL AND carrier_scac_code IS NOT NULL),
kh AS (SELECT keys.*, h.hubs, routes.via_ports FROM keys JOIN h USING (pol_code, pod_code, mode_of_transport)
       JOIN routes USING (pol_code, pod_code, mode_of_transport)),
via AS (SELECT pol_code, pod_code, mode_of_transport, carrier_scac_code, avg(coalesce(vp.via_risk, 25)) AS v
        FROM (SELECT kh.*, unnest(hubs) AS hub FROM kh) x LEFT JOIN vp ON vp.port = x.hub GROUP BY ALL)
SELECT kh.pol_code, kh.pod_code, kh.mode_of_transport, kh.carrier_scac_code, kh.via_ports,
       round(coalesce(lp.vol, 0) / (mv.mv + 0.1) * 40 + coalesce(dr.dest, 0) / 100 * 40 + coalesce(via.v, 0) / 100 * 20, 1) AS risk_score,
       round(100 * (0.4 * (1 - least(coalesce(lp.vol, 0), 48) / 48) + 0.3 * ln(1 + coalesce(lp.volume, 0)) / ln(1001)
                    + 0.3 * coalesce(card.ratio, 0.8)), 1) AS confidence
FROM kh CROSS JOIN mv
LEFT JOIN lp ON lp.lane = kh.pol_code || '-' || kh.pod_code
LEFT JOIN dr ON dr.pod_code = kh.pod_code
LEFT JOIN card ON card.carrier = kh.carrier_scac_code
LEFT JOIN via ON via.pol_code = kh.pol_code AND via.pod_code = kh.pod_code AND via.mode_of_transport = kh.mode_of_transport
              AND via.carrier_scac_code = kh.carrier_scac_code
"""

DISPLAY_FIELDS_SQL = "WITH geo AS (" + SHIPMENT_GEOMETRY_SQL + """)
SELECT p.prediction_id,
       printf('%.1f', round(p.predicted_hours, 1)) || 'h' AS hours_text,
       printf('%.1f', g.distance_value) || ' ' || g.distance_unit AS distance_text,
       printf('%.1f', round(g.co2_kg, 1)) || ' kgCO2e' AS co2_text,
       ['In Transit', 'Customs Clearance', 'Arrived at Hub', 'Out for Delivery'][
         CAST(('0x' || substr(md5(p.prediction_id), 1, 8)) AS BIGINT) % 4 + 1] AS live_status
FROM prediction_results p JOIN geo g USING (prediction_id)
"""

TRAFFIC_DENSITY_SQL = "WITH " + _PORT_POINTS + """
, s AS (
  SELECT DISTINCT source_file, file_row, upper(trim(port_of_dep)) AS pol, upper(trim(port_of_arr)) AS pod,
         coalesce(port_of_dep_act_dt, port_of_dep_est_dt) AS l, coalesce(port_of_arrvl_act_dt, port_of_arrvl_est_dt) AS r FROM shipment_staging
), c AS (
  SELECT s.*, radians(o.lat) AS la1, radians(o.lon) AS lo1, radians(d.lat) AS la2, radians(d.lon) AS lo2
  FROM s JOIN pts o ON o.port_code = substr(pol, 1, 5) JOIN pts d ON d.port_code = substr(pod, 1, 5)
  WHERE r > l AND NOT (o.lat = 0 AND o.lon = 0) AND NOT (d.lat = 0 AND d.lon = 0)
), k AS (
  SELECT *, 2 * asin(sqrt(least(1, pow(sin((la2 - la1) / 2), 2) + cos(la1) * cos(la2) * pow(sin((lo2 - lo1) / 2), 2)))) AS d,
         unnest(generate_series(date_trunc('day', l) + INTERVAL 12 HOUR, r, INTERVAL 1 DAY)) AS t FROM c
), f AS (
  SELECT *, epoch_us(t) - epoch_us(l) AS gone, (epoch_us(t) - epoch_us(l)) / (epoch_us(r) - epoch_us(l)) AS f FROM k WHERE t >= l
), w AS (
  SELECT *, CASE WHEN d = 0 THEN 1 ELSE sin((1 - f) * d) / sin(d) END AS a, CASE WHEN d = 0 THEN 0 ELSE sin(f * d) / sin(d) END AS b FROM f
), p AS (
  SELECT *, a * cos(la1) * cos(lo1) + b * cos(la2) * cos(lo2) AS x, a * cos(la1) * sin(lo1) + b * cos(la2) * sin(lo2) AS y,
         a * sin(la1) + b * sin(la2) AS z FROM w
)
SELECT CAST(date_trunc('month', t) AS DATE) AS month, CAST(5 * floor(degrees(atan2(z, sqrt(x * x + y * y))) / 5) AS INTEGER) AS cell_lat,
       CAST(5 * floor(degrees(atan2(y, x)) / 5) AS INTEGER) AS cell_lon, count(*) AS shipment_days, count(DISTINCT (source_file, file_row)) AS shipments
FROM p GROUP BY ALL
"""
