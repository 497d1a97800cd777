"""Extract visible text from web pages. ``tree`` parses the HTML, ``layout`` renders it and ``job`` runs both."""
