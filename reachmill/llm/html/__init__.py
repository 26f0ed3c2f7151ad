"""Extract the main text of web pages by classifying their DOM nodes with boosted trees."""
