-- The rows of relation tagged, with the channel of their source, medium and campaign.
WITH marked AS (
    SELECT *, contains(medium, 'cp') OR medium = 'ppc' OR starts_with(medium, 'paid') AS paid FROM tagged
)
SELECT
    * EXCLUDE (paid),
    CASE
        WHEN coalesce(source, 'direct') = 'direct' AND coalesce(medium, '(none)') IN ('(not set)', '(none)')
            THEN 'direct'
        WHEN paid AND contains(campaign, 'shop') THEN 'shopping_paid'
        WHEN paid AND source IN ('google', 'bing') THEN 'search_paid'
        WHEN (paid OR medium = 'social_paid')
            AND source IN ('twitter', 'facebook', 'fb', 'instagram', 'ig', 'linkedin', 'pinterest')
            THEN 'social_paid'
        WHEN paid AND source = 'youtube' THEN 'video_paid'
        WHEN medium IN ('display', 'banner', 'expandable', 'interstitial', 'cpm') THEN 'display'
        WHEN paid THEN 'other_paid'
        WHEN contains(medium, 'shop') THEN 'shopping_organic'
        WHEN list_bool_or([
                contains(source, part)
                FOR part IN ['twitter', 't.co', 'facebook', 'instagram', 'linkedin', 'lnkd.in', 'pinterest']])
            OR medium IN (
                'social', 'social_advertising', 'social-advertising', 'social_network', 'social-network',
                'social_media', 'social-media', 'sm', 'social-unpaid', 'social_unpaid')
            THEN 'social_organic'
        WHEN contains(medium, 'video') THEN 'video_organic'
        WHEN medium = 'organic' OR source IN ('google', 'bing', 'yahoo', 'baidu', 'duckduckgo', 'yandex', 'ask')
            THEN 'search_organic'
        WHEN list_has_any([source, medium], ['email', 'mail', 'e-mail', 'e_mail', 'e mail'])
            OR source = 'mail.google.com'
            THEN 'email'
        WHEN medium IN ('affiliate', 'affiliates') THEN 'affiliate'
        WHEN medium IN ('referral', 'audio', 'sms') THEN medium
        WHEN medium LIKE '%push' OR contains(medium, 'mobile') OR contains(medium, 'notification')
            THEN 'mobile_push'
        ELSE '(other)'
    END AS channel
FROM marked
