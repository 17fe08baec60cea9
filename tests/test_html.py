"""Extracting cards, images, ingredients and steps from pages."""

from mestolo.functions.html import listing_parts, parse, recipe_parts

# A made-up page in the site's markup, with decoys.
PAGE = """<html><head><script>var x = "<p class='gz-title'>no</p>"; if (a < b) { y = "</p>"; }</script></head>
<body><div class="gz-title-section"><h1 class="gz-title-page">Ricette</h1></div>
<h2 class="card gz-title"><a title="Pane &amp; olio" href="https://recipes.example/r/1">vedi</a></h2>
<img class="lazyload x" data-src="https://recipes.example/i/1.jpg"><img class="lazy" data-src="no">
<h2 class="gz-title"><span>no link</span></h2>
<div class="gz-description"><p>unclosed<b>bold</div>
<dd class="gz-ingredient"><a>Farina 00</a><span>100g</span></dd>
<dd class="gz-ingredient"><a>Uova</a><span>(medie) 4</span></dd>
<dd class="gz-ingredient"><a>Farina 00</a><span>300&#10;&#9;g&nbsp;</span></dd>
<dd class="gz-ingredient"><a>Sale</a></dd>
<div class="gz-content-recipe-step"><p>Impastate <span>1</span>, poi coprite <span>2</span>.</p><img src="x"></div>
<div class="gz-content-recipe-step-tips"><p>Consiglio</p></div>
<div class="gz-content-recipe gz-content-recipe-step"><p>Cuocete &frac12;.</p><p>Servite.</p></div>
</body></html>"""


def test_listing_parts():
    parts = listing_parts(parse(PAGE))
    assert parts["cards"] == [{"title": "Pane & olio", "Link": "https://recipes.example/r/1"},
                              {"title": None, "Link": None}]
    assert parts["images"] == ["https://recipes.example/i/1.jpg"]


def test_recipe_parts():
    parts = recipe_parts(parse(PAGE))
    assert parts["ingredients"] == [{"name": "Farina 00", "qty": "100g"}, {"name": "Uova", "qty": "(medie) 4"},
                                    {"name": "Farina 00", "qty": "300\n\tg "}, {"name": "Sale", "qty": None}]
    assert parts["steps"] == ["Impastate , poi coprite .", "Cuocete ½.Servite."]


def test_unclosed_p_text_counts_once():
    parts = recipe_parts(parse('<div class="gz-content-recipe-step"><p>a<p>b</div>'))
    assert parts["steps"] == ["ab"]
