-- Label rows without a URL.
SELECT domain, title, topics FROM url_topics WHERE url IS NULL
