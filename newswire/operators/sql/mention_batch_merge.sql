-- One row per distinct mention (all feed fields), with its first landing batch.
SELECT globaleventid, eventtimedate, mentiontimedate, mentiontype, mentionsourcename, mentionidentifier,
       sentenceid, actor1charoffset, actor2charoffset, actioncharoffset, inrawtext, confidence,
       mentiondoclen, mentiondoctone, mentiondocoriginalreporter, mentiondocoriginalsource,
       min(batch_ts) AS batch_ts
FROM mentions GROUP BY ALL
