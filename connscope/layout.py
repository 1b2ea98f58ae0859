"""The connection-record layout and the attack taxonomy.

A connection record is a headerless line of 42 comma-separated fields: 41
features followed by the analyst's label.  Positions 1 to 3 and the label
are text; every other feature is a number.  The layout here is the one place
that knows field names and positions; everything else takes column names.
"""

from __future__ import annotations

# The 42 fields of a connection record, in file order.
RECORD_FIELDS: tuple[str, ...] = (
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes",
    "land", "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in",
    "num_compromised", "root_shell", "su_attempted", "num_root",
    "num_file_creations", "num_shells", "num_access_files", "num_outbound_cmds",
    "is_hot_login", "is_guest_login", "count", "srv_count", "serror_rate",
    "srv_serror_rate", "rerror_rate", "srv_rerror_rate", "same_srv_rate",
    "diff_srv_rate", "srv_diff_host_rate", "dst_host_count",
    "dst_host_srv_count", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate",
    "dst_host_serror_rate", "dst_host_srv_serror_rate", "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate", "label",
)

RECORD_WIDTH = len(RECORD_FIELDS)
LABEL_POSITION = RECORD_WIDTH - 1

# The 41 features (every field but the label), in file order.
FEATURE_FIELDS: tuple[str, ...] = RECORD_FIELDS[:LABEL_POSITION]

# Text features: they become dictionary codes in a feature vector.
CATEGORICAL_FIELDS: tuple[str, ...] = ("protocol_type", "service", "flag")

# The columns that get a value-to-code dictionary.
DICTIONARY_COLUMNS: tuple[str, ...] = CATEGORICAL_FIELDS + ("label",)

# The 38 numeric fields: position 0 and positions 4 to 40.
NUMERIC_POSITIONS: tuple[int, ...] = (0,) + tuple(range(4, LABEL_POSITION))
NUMERIC_FIELDS: tuple[str, ...] = tuple(RECORD_FIELDS[i] for i in NUMERIC_POSITIONS)

# The 13 payload counters, which a connection log keeps in one struct.
CONTENT_FIELDS: tuple[str, ...] = RECORD_FIELDS[9:22]

# Attack taxonomy: each of the 23 known labels and its category.
ATTACK_TAXONOMY: dict[str, tuple[str, ...]] = {
    "normal": ("normal",),
    "dos": ("back", "land", "neptune", "pod", "smurf", "teardrop"),
    "r2l": ("ftp_write", "guess_passwd", "imap", "multihop", "phf", "spy",
            "warezclient", "warezmaster"),
    "u2r": ("buffer_overflow", "loadmodule", "perl", "rootkit"),
    "probe": ("ipsweep", "nmap", "portsweep", "satan"),
}

LABEL_CATEGORY: dict[str, str] = {
    label: category
    for category, labels in ATTACK_TAXONOMY.items()
    for label in labels
}

# Connection flags that mark a SYN error and a REJ error in traffic features.
SYN_ERROR_FLAGS: tuple[str, ...] = ("S0", "S1", "S2", "S3")
REJ_ERROR_FLAGS: tuple[str, ...] = ("REJ",)
