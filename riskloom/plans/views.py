"""Column subsets that the feature queries select from their roughly 100-column stored tables."""

from riskloom.features.customers import AMOUNT_STATS, CUSTOMER_SESSION_STATS
from riskloom.features.frequency import FREQUENCY_KEYS, rare_flag_names
from riskloom.features.rowwise import CALENDAR_FEATURES, DEVICE_FLAGS
from riskloom.features.sessions import SESSION_FEATURES
from riskloom.features.target import encoding_names
from riskloom.features.timeline import GAP_STATS, SPEED_FLAGS, trailing_feature_names
from riskloom.schema import AMOUNT, EVENT_KEY, EVENT_TIME


def _frequency_feature_names(*table_names: str) -> tuple[str, ...]:
    return (
        *table_names,
        *rare_flag_names({name: FREQUENCY_KEYS[name] for name in table_names}),
    )


_WINDOW_FEATURES = (
    "hour",
    "time_diff",
    *GAP_STATS,
    *SPEED_FLAGS,
    "fast_ops_ratio",
    *trailing_feature_names(),
    *AMOUNT_STATS,
    "amt_zscore",
    "compromised_flag",
    *SESSION_FEATURES,
    *CUSTOMER_SESSION_STATS,
    *_frequency_feature_names("mcc_freq", "event_type_hour_freq"),
)

TRAIN_FEATURE_COLUMNS = (
    *EVENT_KEY,
    EVENT_TIME,
    "session_id",
    AMOUNT,
    "file_no",
    "target",
    *_WINDOW_FEATURES,
)

TEST_MATRIX_COLUMNS = (*EVENT_KEY, EVENT_TIME, *_WINDOW_FEATURES, *encoding_names())

TRAIN_MATRIX_COLUMNS = (
    *EVENT_KEY,
    EVENT_TIME,
    "file_no",
    "target",
    *CALENDAR_FEATURES,
    "time_diff",
    "median_time_diff",
    *SPEED_FLAGS,
    "fast_ops_ratio",
    "cnt_1d",
    "sum_7d",
    "log_amt",
    "num_events",
    "amt_zscore",
    *DEVICE_FLAGS,
    "session_num_events",
    "cust_avg_sum_amt_per_session",
    *_frequency_feature_names(
        "mcc_freq",
        "event_desc_freq",
        "event_type_freq",
        "channel_freq",
        "subchannel_freq",
        "currency_freq",
        "event_type_hour_freq",
        "mcc_channel_freq",
    ),
    *encoding_names(),
)

COMBINED_MATRIX_COLUMNS = (
    "split",
    *EVENT_KEY,
    EVENT_TIME,
    "session_id",
    AMOUNT,
    "compromised",
    "file_no",
    "target",
    *CALENDAR_FEATURES,
    "time_diff",
    "median_time_diff",
    "td_lt_1m",
    "fast_ops_ratio",
    "cnt_1d",
    "sum_7d",
    "log_amt",
    "num_events",
    "std_amt",
    "amt_zscore",
    "device_missing",
    "compromised_flag",
    "session_num_events",
    "session_median_amt",
    "session_duration",
    "cust_avg_sum_amt_per_session",
    *_frequency_feature_names(
        "pos_freq",
        "accept_lang_freq",
        "browser_lang_freq",
        "timezone_freq",
        "os_freq",
        "mcc_timezone_freq",
        "os_channel_freq",
        "mcc_currency_freq",
    ),
    *encoding_names(),
)
