-- Events with a Goldstein score strictly below -5.
SELECT globaleventid, actor1countrycode, actor2countrycode, goldsteinscale
FROM news_events WHERE goldsteinscale IS NOT NULL AND goldsteinscale < -5
