-- The 16 counts and 16 rare flags of each distinct train and test operation.
WITH found AS (
    SELECT split, customer_id, event_id,
           map(list(wanted.model), list(freq)) AS counts,
           map(list(wanted.model), list(coalesce(freq < threshold, false)::INT)) AS flags
    FROM (SELECT DISTINCT * FROM (${frequency_keys}) WHERE split IN ('train', 'test')) AS wanted
    LEFT JOIN (SELECT *, false AS has_null FROM (${counts_with_threshold})) AS known
        ON wanted.model = known.model AND wanted.has_null = known.has_null
        AND wanted.key1 = known.key1 AND wanted.key2 IS NOT DISTINCT FROM known.key2
    GROUP BY split, customer_id, event_id
)
SELECT split, customer_id, event_id,
       counts['mcc_freq'] AS mcc_freq,
       counts['event_desc_freq'] AS event_desc_freq,
       counts['event_type_freq'] AS event_type_freq,
       counts['channel_freq'] AS channel_freq,
       counts['subchannel_freq'] AS subchannel_freq,
       counts['currency_freq'] AS currency_freq,
       counts['pos_freq'] AS pos_freq,
       counts['accept_lang_freq'] AS accept_lang_freq,
       counts['browser_lang_freq'] AS browser_lang_freq,
       counts['timezone_freq'] AS timezone_freq,
       counts['os_freq'] AS os_freq,
       counts['event_type_hour_freq'] AS event_type_hour_freq,
       counts['mcc_channel_freq'] AS mcc_channel_freq,
       counts['mcc_timezone_freq'] AS mcc_timezone_freq,
       counts['os_channel_freq'] AS os_channel_freq,
       counts['mcc_currency_freq'] AS mcc_currency_freq,
       flags['mcc_freq'] AS mcc_code_is_rare,
       flags['event_desc_freq'] AS event_desc_is_rare,
       flags['event_type_freq'] AS event_type_nm_is_rare,
       flags['channel_freq'] AS channel_indicator_type_is_rare,
       flags['subchannel_freq'] AS channel_indicator_sub_type_is_rare,
       flags['currency_freq'] AS currency_iso_cd_is_rare,
       flags['pos_freq'] AS pos_cd_is_rare,
       flags['accept_lang_freq'] AS accept_language_is_rare,
       flags['browser_lang_freq'] AS browser_language_is_rare,
       flags['timezone_freq'] AS timezone_is_rare,
       flags['os_freq'] AS operating_system_type_is_rare,
       flags['event_type_hour_freq'] AS event_type_nm_hour_is_rare,
       flags['mcc_channel_freq'] AS mcc_code_channel_indicator_type_is_rare,
       flags['mcc_timezone_freq'] AS mcc_code_timezone_is_rare,
       flags['os_channel_freq'] AS operating_system_type_channel_indicator_type_is_rare,
       flags['mcc_currency_freq'] AS mcc_code_currency_iso_cd_is_rare
FROM found
