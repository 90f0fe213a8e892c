"""Connection record schema and traffic class definitions."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# The 41 connection features, in record field order.
FEATURES = (
    "duration",
    "protocol_type",
    "service",
    "flag",
    "src_bytes",
    "dst_bytes",
    "land",
    "wrong_fragment",
    "urgent",
    "hot",
    "num_failed_logins",
    "logged_in",
    "num_compromised",
    "root_shell",
    "su_attempted",
    "num_root",
    "num_file_creations",
    "num_shells",
    "num_access_files",
    "num_outbound_cmds",
    "is_host_login",
    "is_guest_login",
    "count",
    "srv_count",
    "serror_rate",
    "srv_serror_rate",
    "rerror_rate",
    "srv_rerror_rate",
    "same_srv_rate",
    "diff_srv_rate",
    "srv_diff_host_rate",
    "dst_host_count",
    "dst_host_srv_count",
    "dst_host_same_srv_rate",
    "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate",
    "dst_host_srv_diff_host_rate",
    "dst_host_serror_rate",
    "dst_host_srv_serror_rate",
    "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate",
)
CATEGORICAL_FEATURES = ("protocol_type", "service", "flag")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)

RECORD_FIELDS = (*FEATURES, "label")
RECORD_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name in NUMERIC_FEATURES else StringType())
        for name in RECORD_FIELDS
    ]
)

# Classes the model predicts, sorted by code point. This order is also used to break ties.
KNOWN_CLASSES = ("DoS", "Probe", "R2L", "U2R", "normal")
NORMAL = "normal"
OTHER = "other"
ALL_CLASSES = (*KNOWN_CLASSES, OTHER)
# Attack classes prioritised by feature selection and the decision rule.
FOCUS_CLASSES = ("DoS", "Probe")
PROBABILITY_COLUMNS = {name: f"p_{name.lower()}" for name in KNOWN_CLASSES}

# Raw labels for each class, exactly as they appear in the source records.
ATTACK_NAMES = {
    "normal": ("normal.",),
    "DoS": (
        "back.",
        "land.",
        "neptune.",
        "pod.",
        "smurf.",
        "teardrop.",
        "apache2.",
        "udpstorm.",
        "processtable.",
        "worm.",
        "mailbomb.",
    ),
    "Probe": ("satan.", "ipsweep.", "nmap.", "portsweep.", "mscan.", "saint."),
    "R2L": (
        "ftp_write.",
        "guess_passwd.",
        "imap.",
        "multihop.",
        "phf.",
        "spy.",
        "warezclient.",
        "warezmaster.",
        "xlock.",
        "xsnoop.",
        "snmpguess.",
        "snmpgetattack.",
        "httptunnel.",
        "sendmail.",
    ),
    "U2R": (
        "buffer_overflow.",
        "loadmodule.",
        "rootkit.",
        "perl.",
        "sqlattack.",
        "xterm.",
        "ps.",
    ),
}

# Per-class training weights, applied on top of the weights that correct for class imbalance.
CLASS_WEIGHTS = {"DoS": 25.0, "Probe": 20.0, "R2L": 3.0, "U2R": 5.0, "normal": 1.0}

SEED = 42
