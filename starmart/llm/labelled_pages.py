"""Small pages, written for training, whose parts are labelled as content or not.

``data-main`` labels an element and what it holds as content, ``data-rest`` as anything
else; without a label an element follows its parent, and the page itself is no content.
"""

_LONG = "A paragraph of running text that goes on for a while, as paragraphs of an article do, and then ends."

LABELLED_PAGES = (
    f"""<html><head><title>Trees</title></head><body><nav><ul><li><a href=/>Home</a></li><li><a href=/a>About us</a></li></ul></nav>
    <div class="ad">Buy now.</div><article data-main><h1>Trees</h1><p>{_LONG}</p><p>Short.</p><p>{_LONG}</p><p>Yes.</p></article>
    <footer>All rights reserved by the makers of this page.</footer></body></html>""",
    f"""<html><body><header><h1>The Daily Page</h1><p>News for all</p></header><div id="menu"><a href=/x>Sport</a></div>
    <main data-main><h2>Rain</h2><p>{_LONG}</p><ul><li>One</li><li>Two</li></ul><aside data-rest><p>{_LONG}</p></aside><p>End.</p></main>
    <aside class="sidebar"><h3>More</h3><p>{_LONG}</p></aside><footer><p>Contact</p></footer></body></html>""",
    f"""<html><body><div class="cookie-notice"><p>We use cookies to make this page better for you and for everyone else who visits it.</p><button>OK</button></div>
    <div class="content" data-main><h1>Bread</h1><p>{_LONG}</p><blockquote><p>Bake it.</p></blockquote><table><tr><td>Flour</td><td>1</td></tr></table></div>
    <div id="comments"><h3>Comments</h3><div class="comment"><p>{_LONG}</p></div><div class="comment"><p>Nice.</p></div></div></body></html>""",
    f"""<html><body><article data-main><header data-rest><p>Posted on Monday</p></header><h1>Boats</h1><p>{_LONG}</p><div class="ad" data-rest><p>{_LONG}</p></div>
    <p>{_LONG}</p><form data-rest><p>Your name</p><button>Send</button></form><p>So.</p><section class="comments" data-rest><p>{_LONG}</p><p>Agreed.</p></section>
    <footer data-rest><p>Filed under boats</p></footer><nav data-rest><ul><li><a href=/n>Next</a></li></ul></nav></article></body></html>""",
    f"""<html><body data-main><h1>Plain page</h1><p>{_LONG}</p><p>Short too.</p><p>{_LONG}</p></body></html>""",
    f"""<html><body><div class="banner"><p>Sale</p></div><section data-main><h2>Stone</h2><p>{_LONG}</p><figure><figcaption>A stone</figcaption></figure><p>{_LONG}</p></section>
    <div class="related"><ul><li><a href=/1>Other stones of interest</a></li><li><a href=/2>Sand</a></li></ul></div><div class="newsletter"><form><p>{_LONG}</p></form></div></body></html>""",
    f"""<html><body><noscript><p>Please turn on scripts.</p></noscript><div class="post" data-main><p>{_LONG}</p><p>Ha.</p><div class="share" data-rest><a href=/s>Share</a></div><pre>x = 1</pre></div>
    <div class="footer"><p>{_LONG}</p></div></body></html>""",
    f"""<html><body><article data-main><p>{_LONG}</p><div><p>In a box.</p><p>{_LONG}</p></div><h3>Part</h3><ol><li>First</li><li><a href=/l>Linked</a></li></ol><p>Ok.</p></article>
    <div class="popup"><p>{_LONG}</p></div></body></html>""",
)
