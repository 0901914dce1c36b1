SELECT text_id,
       len(list_filter(regexp_extract_all(lower(body), '[a-z]+'), lambda word: word SIMILAR TO
           'bad|(broken|damage|spoil|rotten|expire|mold|leak|wrong|missing|stale|late|rude|refund|pricey|smell).*')) > 0
           AS flagged,
       CASE WHEN problem IS NULL THEN NULL WHEN problem AND flagged THEN 'tp' WHEN problem THEN 'fn'
            WHEN flagged THEN 'fp' WHEN NOT flagged THEN 'tn' ELSE 'unanswered' END AS outcome
FROM shopper_texts
WHERE kind = 'review'
