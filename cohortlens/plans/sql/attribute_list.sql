-- The attributes of the current row, with their places in the two orders of pairs.
FROM (VALUES
    ('RANGE_BUREAU', range_bureau, 1, 1),
    ('RATING_TC', rating_tc, 2, 5),
    ('FLAG_APP_ATIVO', flag_app_ativo, 3, 3),
    ('FLAG_SELLERS', flag_sellers, 4, 4),
    ('NISE_TAG', nise_tag, 5, 2)
) attribute(name, val, policy_place, channel_place)
