"""Fixed schemas for landed pulls, raw tables, staged relations and outputs.

Landed pulls are always read with these schemas, so fields bind by name and
never by position, and an unknown field in the data is ignored. Times in the
feeds are text such as ``2026-08-10T12:34Z``; staging parses them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns every landed row carries besides the feed record itself.
LANDING_COLUMNS = ["pull_id", "pulled_at", "payload_pos"]

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, NTZ, DATE = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FLARE_FIELD_TYPES = [
    ("flrID", S), ("catalog", S), ("instruments", S), ("beginTime", S), ("peakTime", S),
    ("endTime", S), ("classType", S), ("sourceLocation", S), ("activeRegionNum", L),
    ("note", S), ("submissionTime", S), ("versionId", I), ("link", S), ("linkedEvents", S),
    ("sentNotifications", S),
]

IMPACT_FIELD_TYPES = [("location", S), ("arrivalTime", S), ("isGlancingBlow", B), ("isMinorImpact", B)]

RUN_FIELD_TYPES = [
    ("link", S), ("modelCompletionTime", S), ("au", D), ("estimatedShockArrivalTime", S),
    ("estimatedDuration", D), ("rmin_re", D), ("kp_18", D), ("kp_90", D), ("kp_135", D),
    ("kp_180", D), ("isEarthGB", B), ("isEarthMinorImpact", B),
]

ANALYSIS_FIELD_TYPES = [
    ("link", S), ("isMostAccurate", B), ("time21_5", S), ("latitude", D), ("longitude", D),
    ("halfAngle", D), ("speed", D), ("type", S), ("featureCode", S), ("imageType", S),
    ("measurementTechnique", S), ("note", S), ("levelOfData", D), ("tilt", D),
    ("minorHalfWidth", D), ("speedMeasuredAtHeight", D), ("submissionTime", S),
]

RUN = struct(RUN_FIELD_TYPES + [("impactList", T.ArrayType(struct(IMPACT_FIELD_TYPES)))])
ANALYSIS = struct(ANALYSIS_FIELD_TYPES + [("enlilList", T.ArrayType(RUN))])

CME_PARENT_FIELD_TYPES = [
    ("activityID", S), ("catalog", S), ("startTime", S), ("instruments", S),
    ("sourceLocation", S), ("activeRegionNum", L), ("note", S), ("submissionTime", S),
    ("versionId", I), ("link", S), ("linkedEvents", S), ("sentNotifications", S),
]

KP_FIELD_TYPES = [("observedTime", S), ("kpIndex", D), ("source", S)]

STORM_PARENT_FIELD_TYPES = [
    ("gstID", S), ("startTime", S), ("link", S), ("linkedEvents", S), ("submissionTime", S),
    ("versionId", I), ("sentNotifications", S),
]

LANDING_TYPES = [("pull_id", L), ("pulled_at", TS), ("payload_pos", L)]

FLARE_PULLS = struct(LANDING_TYPES + FLARE_FIELD_TYPES)
CME_PULLS = struct(LANDING_TYPES + CME_PARENT_FIELD_TYPES + [("cmeAnalyses", T.ArrayType(ANALYSIS))])
STORM_PULLS = struct(LANDING_TYPES + STORM_PARENT_FIELD_TYPES
                     + [("allKpIndex", T.ArrayType(struct(KP_FIELD_TYPES)))])

PULL_LOG = struct([
    ("pull_id", L), ("feed", S), ("as_of", DATE), ("start_date", DATE), ("end_date", DATE),
    ("pulled_at", TS), ("status", S), ("http_status", I),
])

LIVE_READINGS = struct([
    ("reading_id", L), ("metric", S), ("observed_time", NTZ), ("value", D), ("source", S),
    ("received_at", TS),
])

ARCHIVE_LINES = struct([("line_no", L), ("line", S)])

FLARE_FIELDS = [n for n, _ in FLARE_FIELD_TYPES]
CME_PARENT_FIELDS = [n for n, _ in CME_PARENT_FIELD_TYPES]
ANALYSIS_FIELDS = [n for n, _ in ANALYSIS_FIELD_TYPES]
RUN_FIELDS = [n for n, _ in RUN_FIELD_TYPES]
IMPACT_FIELDS = [n for n, _ in IMPACT_FIELD_TYPES]
STORM_PARENT_FIELDS = [n for n, _ in STORM_PARENT_FIELD_TYPES]
KP_FIELDS = [n for n, _ in KP_FIELD_TYPES]

# Raw tables: column order as stored, the key, and the columns that order
# occurrences of a key (greatest wins). The ordering columns are kept in the
# stored table so that any replay, in any order, leaves it unchanged.
RAW_FLR = FLARE_FIELDS
RAW_CME = CME_PARENT_FIELDS
RAW_CME_ANALYSES = ["analysis_link", "activityID"] + ANALYSIS_FIELDS[1:]
RAW_CME_ENLIL = ["enlil_link", "analysis_link"] + RUN_FIELDS[1:]
RAW_CME_IMPACTS = ["enlil_link"] + IMPACT_FIELDS
RAW_GST = STORM_PARENT_FIELDS
RAW_GST_KP = ["kp_id", "gstID"] + KP_FIELDS

FEED_ORDER = ["_pull_id", "_payload_pos"]
ANALYSIS_ORDER = FEED_ORDER + ["_analysis_pos"]
RUN_ORDER = ANALYSIS_ORDER + ["_run_pos"]

# Staging renames, raw name -> staged name, in staged column order.
STAGE_FLR = [
    ("flrID", "flr_id"), ("catalog", "catalog"), ("beginTime", "begin_time"),
    ("peakTime", "peak_time"), ("endTime", "end_time"), ("classType", "class_type"),
    ("sourceLocation", "source_location"), ("activeRegionNum", "active_region_num"),
    ("note", "note"), ("submissionTime", "submission_time"), ("versionId", "version_id"),
    ("link", "link"), ("instruments", "instruments"), ("linkedEvents", "linked_events"),
    ("sentNotifications", "sent_notifications"),
]
STAGE_FLR_TIMES = ["beginTime", "peakTime", "endTime", "submissionTime"]

STAGE_CME = [
    ("activityID", "cme_id"), ("catalog", "catalog"), ("startTime", "start_time"),
    ("instruments", "instruments"), ("sourceLocation", "source_location"),
    ("activeRegionNum", "active_region_num"), ("note", "note"),
    ("submissionTime", "submission_time"), ("versionId", "version_id"), ("link", "link"),
    ("linkedEvents", "linked_events"), ("sentNotifications", "sent_notifications"),
]
STAGE_CME_TIMES = ["startTime", "submissionTime"]

STAGE_CME_ANALYSES = [
    ("analysis_link", "analysis_link"), ("activityID", "cme_id"),
    ("isMostAccurate", "is_most_accurate"), ("time21_5", "time_21_5"),
    ("latitude", "latitude"), ("longitude", "longitude"), ("halfAngle", "half_angle"),
    ("speed", "speed"), ("type", "type"), ("featureCode", "feature_code"),
    ("imageType", "image_type"), ("measurementTechnique", "measurement_technique"),
    ("note", "note"), ("levelOfData", "level_of_data"), ("tilt", "tilt"),
    ("minorHalfWidth", "minor_half_width"),
    ("speedMeasuredAtHeight", "speed_measured_at_height"),
    ("submissionTime", "submission_time"),
]
STAGE_CME_ANALYSES_TIMES = ["time21_5", "submissionTime"]

STAGE_CME_RUNS = [
    ("enlil_link", "enlil_link"), ("analysis_link", "analysis_link"),
    ("modelCompletionTime", "model_completion_time"), ("au", "au"),
    ("estimatedShockArrivalTime", "estimated_shock_arrival_time"),
    ("estimatedDuration", "estimated_duration"), ("rmin_re", "rmin_re"),
    ("kp_18", "kp_18"), ("kp_90", "kp_90"), ("kp_135", "kp_135"), ("kp_180", "kp_180"),
    ("isEarthGB", "is_earth_gb"), ("isEarthMinorImpact", "is_earth_minor_impact"),
]
STAGE_CME_RUNS_TIMES = ["modelCompletionTime", "estimatedShockArrivalTime"]

STAGE_CME_IMPACTS = [
    ("enlil_link", "enlil_link"), ("location", "location"), ("arrivalTime", "arrival_time"),
    ("isGlancingBlow", "is_glancing_blow"), ("isMinorImpact", "is_minor_impact"),
]
STAGE_CME_IMPACTS_TIMES = ["arrivalTime"]

STAGE_GST = [
    ("gstID", "gst_id"), ("startTime", "start_time"), ("link", "link"),
    ("linkedEvents", "linked_events"), ("submissionTime", "submission_time"),
    ("versionId", "version_id"), ("sentNotifications", "sent_notifications"),
]
STAGE_GST_TIMES = ["startTime", "submissionTime"]

STAGE_KP = [
    ("kp_id", "kp_id"), ("gstID", "gst_id"), ("observedTime", "observed_time"),
    ("kpIndex", "kp_index"), ("source", "source"),
]
STAGE_KP_TIMES = ["observedTime"]

OUTLOOK = struct([
    ("gst_id", S), ("last_observed_time", NTZ), ("last_kp_index", D), ("source", S),
    ("aurora_chance", S), ("calculated_at", TS),
])

TIMELINE = struct([
    ("event_id", S), ("event_type", S), ("event_time", NTZ), ("description", S), ("severity_score", D),
])

# The published archive: one JSON object per event, times as text.
ARCHIVE = struct([
    ("event_id", S), ("event_type", S), ("event_time", S), ("description", S), ("severity_score", D),
])
ARCHIVE_FIELDS = [f.name for f in ARCHIVE.fields]
